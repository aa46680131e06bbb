"""Writers: tables, JSON lines and message topics."""
