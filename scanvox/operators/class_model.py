"""Predict the classification of points from scans that have one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.sinks.workspace import Workspace

#: Classes that are learned and predicted.
CLASSES = range(10)
#: Steps of intensity (0 to 65535) and of each colour channel (0 to 255) that count as alike.
INTENSITY_STEP, COLOUR_STEP = 2048, 32
#: Added to every count, so that a value never seen with a class doesn't rule it out.
SMOOTHING = 0.1

#: A point's measurements as steps, null where it lacks them, and how many steps there are.
MEASURES = {"bright": 65536 // INTENSITY_STEP, "colour": (256 // COLOUR_STEP) ** 3}


def with_measures(points: DataFrame) -> DataFrame:
    step = lambda c, size, most: F.least(F.greatest(F.floor(F.col(c) / size), F.lit(0)), F.lit(most - 1))
    side = 256 // COLOUR_STEP
    red, green, blue = (step(c, COLOUR_STEP, side) for c in ("red", "green", "blue"))
    return points.withColumns({"bright": step("intensity", INTENSITY_STEP, MEASURES["bright"]),
                               "colour": (red * side + green) * side + blue})


def elsewhere(counts: DataFrame, measure: str) -> DataFrame:
    """Points of each class with each value of ``measure`` in all files but the one of the row."""
    sums = F.array(*[F.sum(F.col("n")[k]) for k in CLASSES])
    own = counts.where(F.col(measure).isNotNull()).groupBy("source_file", measure).agg(sums.alias("own"))
    every = own.groupBy(measure).agg(F.array(*[F.sum(F.col("own")[k]) for k in CLASSES]).alias("every"))
    return own.join(every, measure).select("source_file", measure, F.zip_with("every", "own", lambda a, b: a - b).alias(f"n_{measure}"))


def predict_classes(points: DataFrame) -> DataFrame:
    """Add ``predicted_class``: the likeliest class by intensity and colour, learned from all other files.

    A naive Bayes model of counts.  The counts of a point's own file are taken
    off those of all files, which is exact for whole numbers, so a file's own
    classes never touch its predictions, and every labelled file still teaches
    all others.  A missing measurement is left out of the product.  The
    prediction is null only if no other file holds a class from 0 to 9.

    Points are counted once by file and measurements.  Everything else works
    on these counts, at most a few thousand rows a file.
    """
    space = Workspace(points, "class-model")
    measured = with_measures(points)
    group = ["source_file", *MEASURES]
    per_class = F.array(*[F.count_if(F.col("classification") == k) for k in CLASSES])
    counts = space.keep(measured.groupBy(*group).agg(per_class.alias("n")))
    own = counts.groupBy("source_file").agg(F.array(*[F.sum(F.col("n")[k]) for k in CLASSES]).alias("own"))
    every = own.agg(*[F.coalesce(F.sum(F.col("own")[k]), F.lit(0)) for k in CLASSES]).first()
    others = own.select("source_file", F.zip_with(F.array(*[F.lit(n) for n in every]), "own", lambda a, b: a - b).alias("n_all"))

    judged = counts.drop("n").join(others, "source_file")
    for measure in MEASURES:
        judged = judged.join(elsewhere(counts, measure), ["source_file", measure], "left")

    def score(k: int) -> Column:
        total = F.col("n_all")[k]
        likely = F.log(total)
        for measure, steps in MEASURES.items():
            share = F.log((F.col(f"n_{measure}")[k] + SMOOTHING) / (total + SMOOTHING * steps))
            likely = likely + F.coalesce(share, F.lit(0.0))
        return F.when(total > 0, F.struct(likely.alias("score"), F.lit(-k).alias("order")))

    best = F.array_max(F.array_compact(F.array(*[score(k) for k in CLASSES])))
    predicted = judged.select(*[F.col(c).alias(f"of_{c}") for c in group], (-best.order).cast("long").alias("predicted_class"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group]
    return measured.join(predicted, same, "left").drop(*MEASURES, *[f"of_{c}" for c in group])
