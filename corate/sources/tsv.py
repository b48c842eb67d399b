"""Read and write ratings and similarities as TSV with no header, quoting or escaping.

Lines are parsed as plain text because Spark's CSV format would trim values and interpret quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    split,
    struct,
    when,
)

from corate.functions.text import has_tab_or_newline
from corate.sources.lines import read_lines
from corate.sources.ratings import (
    STATUS_OK,
    RATING_COLUMNS,
    BadRowPolicy,
    accepted,
    rating_status,
)

# Schema of a similarity file, in field order.
SIMILARITY_FIELDS = {
    "item": "string",
    "item2": "string",
    "correlation": "double",
    "regularized_correlation": "double",
    "cosine_similarity": "double",
    "jaccard_similarity": "double",
    "size": "bigint",
    "num_raters": "bigint",
    "num_raters2": "bigint",
}
UNDEFINED = "NaN"

# A cast alone would also accept "NaN", "4d" and hexadecimal numbers.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``status``, ``user_id``, ``item`` and ``rating`` columns.

    Fields after the third are ignored. For invalid lines the three values are null and the status
    is ``too_few_fields``, ``empty_key`` or ``bad_rating`` instead of ``ok``.
    """
    user, item, raw_rating = (get("fields", index) for index in range(3))
    rating, status = col("rating"), col("status")
    has_keys = (user != "") & (item != "")
    status_expr = when(raw_rating.isNull(), "too_few_fields").otherwise(
        rating_status(has_keys, rating)
    )
    values = zip(RATING_COLUMNS, (user, item, rating))
    parsed = struct(
        status,
        *(when(status == STATUS_OK, value).alias(name) for name, value in values),
    )
    # Emit the fields through a generator so that downstream filters do not re-parse the line.
    return (
        lines_df.withColumn("fields", split("line", "\t"))
        .withColumn(
            "rating", when(raw_rating.rlike(_DECIMAL), raw_rating.try_cast("double"))
        )
        .withColumn("status", status_expr)
        .select(*lines_df.columns, inline(array(parsed)))
    )


def read_ratings(
    spark: SparkSession, path: str | Sequence[str], on_bad: BadRowPolicy = "raise"
) -> DataFrame:
    """Read ratings from TSV files whose first three fields are user, item and rating."""
    return accepted(parse_rating_lines(read_lines(spark, path)), on_bad)


def _format_field(name: str, data_type: str) -> Column:
    text = col(name).cast("string")
    if data_type == "string":
        error_message = concat(lit(f"{name} holds a tab or a line break: "), text)
        text = when(has_tab_or_newline(text), raise_error(error_message)).otherwise(
            text
        )
    return coalesce(text, lit(UNDEFINED))


def _write_tsv(df: DataFrame, path: str) -> None:
    df.select(
        concat_ws("\t", *(_format_field(*column) for column in df.dtypes))
    ).write.text(path)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write user, item and rating to a new directory. Integer ratings omit the decimal point."""
    formatted_rating = regexp_replace(col("rating").cast("string"), r"\.0\z", "").alias(
        "rating"
    )
    _write_tsv(ratings.select("user_id", "item", formatted_rating), path)


def write_similarities(similarities: DataFrame, path: str) -> None:
    """Write the nine similarity columns to a new directory, with undefined scores as ``NaN``."""
    _write_tsv(similarities.select(*SIMILARITY_FIELDS), path)


def read_similarities(spark: SparkSession, path: str) -> DataFrame:
    """Read similarity files without loss of precision. A malformed number fails the job."""
    columns = []
    for index, (name, data_type) in enumerate(SIMILARITY_FIELDS.items()):
        field = col("fields")[index]
        if data_type == "double":
            field = nullif(field, lit(UNDEFINED))
        columns.append(field.cast(data_type).alias(name))
    return (
        spark.read.text(path)
        .select(split("value", "\t").alias("fields"))
        .select(columns)
    )
