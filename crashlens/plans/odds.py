"""How make, body style and contributing factors change the odds of a death in a unit."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.breakdowns import latest_unit_versions
from crashlens.session import stored
from crashlens.sources.tables import CrashTables

CONSTANT = "constant:"
TERM_COLUMNS = (("make", "VEH_MAKE_ID"), ("body_style", "VEH_BODY_STYL_ID"),
                ("factor", "CONTRIB_FACTR_1_ID"), ("factor", "CONTRIB_FACTR_2_ID"))


def _terms() -> Column:
    """The terms that hold for a unit, as ``kind:value``; NULL and NA are none."""
    named = [F.when(F.col(c) != "NA", F.concat(F.lit(f"{kind}:"), F.col(c))) for kind, c in TERM_COLUMNS]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))


def unit_death_odds(units: DataFrame) -> DataFrame:
    """Per term, the number of units that it holds for and its odds ratio, the other terms held equal.

    Fits a logistic regression on the current version of every unit with a
    known death count. Its coefficients, the constant's included, minimise the
    summed log loss plus half the sum of their squares. Units with the same
    terms and outcome are counted first and fitted as one weighted row, so the
    passes of the fit read far fewer rows than there are units. The driver
    holds one number per term.
    """
    spark = units.sparkSession
    known = latest_unit_versions(units).where("DEATH_CNT IS NOT NULL")
    patterns = stored(known.groupBy(_terms().alias("terms"), (F.col("DEATH_CNT") > 0).cast("double").alias("label"))
                      .agg(F.count(F.lit(1)).alias("weight")), "death_patterns")
    counts = patterns.select(F.explode("terms").alias("term"), "weight").groupBy("term").agg(F.sum("weight").alias("unit_count"))
    term_count, total = counts.count(), patterns.agg(F.sum("weight")).first()[0]
    ratios = _odds_ratios(patterns, term_count, total) if term_count else []
    fitted = spark.createDataFrame(ratios, "term string, odds_ratio double")
    return counts.join(fitted, "term").select(
        F.substring_index("term", ":", 1).alias("kind"), F.expr("substring(term, instr(term, ':') + 1)").alias("value"),
        "unit_count", "odds_ratio")


def _odds_ratios(patterns: DataFrame, term_count: int, total: int) -> list[tuple[str, float]]:
    """Each term's odds ratio.

    Spark leaves its own constant out of the penalty and ignores a column that
    never varies. The constant is therefore a term of every unit, and two rows
    without any term make it vary. Their loss is the same for all coefficients,
    so they do not move the minimum.
    """
    rows = patterns.select(F.concat("terms", F.array(F.lit(CONSTANT))).alias("terms"), "label", F.col("weight").cast("double"))
    neutral = patterns.sparkSession.createDataFrame([([], 0.0, total / 2), ([], 1.0, total / 2)], rows.schema)
    words = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=term_count + 1).fit(rows)
    fit = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, regParam=1 / (2 * total),
                             maxIter=2000, tol=1e-13)
    model = fit.fit(words.transform(rows.unionAll(neutral)))
    found = zip(words.vocabulary, model.coefficients.toArray().tolist())
    return [(term, math.exp(c)) for term, c in found if term != CONSTANT]


def run_unit_death_odds(spark: SparkSession, folder: str) -> DataFrame:
    return unit_death_odds(CrashTables.from_folder(spark, folder).units)
