"""Groups of spellings in the free texts of charges and damaged property.

Officers type these texts by hand, so one offence occurs under many spellings
and a search for one of them misses the others. Texts are first brought to a
plain form (upper case, words of letters), then forms a few typing errors
apart are linked, and linked forms make a group.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.session import stored
from crashlens.sources.tables import CrashTables

ONE_ERROR_CHARS = 6    # forms this long may differ by one error
TWO_ERRORS_CHARS = 16  # and these by two
# How much longer the other form is, and how far its middle then lies from the place where this form must be cut:
# no two errors shift more than that.
CUTS = [(longer, shift) for longer in range(3) for shift in range(-2, 3) if abs(shift) + abs(longer + shift) <= 2]


def plain_form(text: Column) -> Column:
    """Upper case for a-z and one space for each run of ASCII characters other than letters, none at the ends."""
    return F.trim(F.regexp_replace(F.translate(text, ascii_lowercase, ascii_uppercase), r"[\x00-@\[-`{-\x7F]+", " "))


def _part(size: Column, side: str, text: Column, wanted: Column) -> Column:
    return F.when(wanted, F.struct(size.alias("size"), F.lit(side).alias("side"), text.alias("text")))


def _halves(form: Column, size: Column, cut: Column, wanted: Column) -> list[Column]:
    return [_part(size, "left", F.substring(form, F.lit(1), cut), wanted),
            _part(size, "right", F.substring(form, cut + 1, F.char_length(form)), wanted)]


def _keys(forms: DataFrame, parts: list[Column], name: str) -> DataFrame:
    """One row per form, part and way to leave out one character of the part or none."""
    text = F.col("part.text")
    shortened = F.transform(F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: F.xxhash64(
        "part.size", "part.side", F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))
    return (forms.select("column_name", F.col("form").alias(name), F.explode(F.array_compact(F.array(*parts))).alias("part"))
            .select("column_name", name, F.explode(F.array_distinct(shortened)).alias("key")))


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs ``longer``, ``shorter`` of different forms of one column that few enough errors set apart.

    Two texts one error apart are equal once the right character is left out of
    each. Of two errors, at most one falls into one of the halves of a text, so
    longer texts are looked up by half. Only texts that share such a key meet,
    and their distance is then measured.
    """
    form = F.col("form")
    size = F.char_length(form)
    two = size >= TWO_ERRORS_CHARS
    own = [*_halves(form, size, F.floor(size / 2).cast("int"), two), _part(size, "whole", form, ~two & (size >= ONE_ERROR_CHARS))]
    sought = [half for longer, shift in CUTS
              for half in _halves(form, size + longer, F.floor((size + longer) / 2).cast("int") + shift, size + longer >= TWO_ERRORS_CHARS)]
    sought += [_part(size + longer, "whole", form, (size + longer).between(ONE_ERROR_CHARS, TWO_ERRORS_CHARS - 1)) for longer in range(2)]
    errors = F.when(F.char_length("longer") >= TWO_ERRORS_CHARS, 2).otherwise(1)
    return (_keys(forms, own, "longer").join(_keys(forms, sought, "shorter"), ["column_name", "key"])
            .where((F.col("longer") != F.col("shorter")) & (F.levenshtein("longer", "shorter") <= errors))
            .select("column_name", "longer", "shorter"))


def free_text_spelling_groups(charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per column and distinct text: its rows and ``group_label``, its group's most frequent plain form.

    Rows are counted per text before anything else, so all later work grows
    with the number of different texts only. Of equally frequent forms the
    smallest is the label; NULL texts are left out.
    """
    written = (charges.select(F.lit("CHARGE").alias("column_name"), F.col("CHARGE").alias("text"))
               .unionAll(damages.select(F.lit("DAMAGED_PROPERTY"), "DAMAGED_PROPERTY")).where("text IS NOT NULL"))
    texts = stored(written.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("row_count"))
                   .withColumn("form", plain_form(F.col("text"))), "distinct_texts")
    forms = stored(texts.groupBy("column_name", "form").agg(F.sum("row_count").alias("form_rows")), "plain_forms")

    node = lambda form: F.struct("column_name", F.col(form).alias("form"))
    roots = connected_components(similar_forms(forms).select(node("longer").alias("a"), node("shorter").alias("b")))
    grouped = (forms.join(roots.select("node.*", F.col("root.form").alias("root")), ["column_name", "form"], "left")
               .withColumn("root", F.coalesce("root", "form")))
    labels = grouped.groupBy("column_name", "root").agg(F.min(F.struct(-F.col("form_rows"), "form"))["form"].alias("group_label"))
    labelled = grouped.join(labels, ["column_name", "root"]).select("column_name", "form", "group_label")
    return texts.join(labelled, ["column_name", "form"]).select("column_name", "text", "row_count", "group_label")


def run_free_text_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    tables = CrashTables.from_folder(spark, folder)
    return free_text_spelling_groups(tables.charges, tables.damages)
