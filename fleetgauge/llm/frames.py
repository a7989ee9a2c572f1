"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.words import iter_slices


def sanitized_text() -> Column:
    """Return the ``text`` column in the form all operators use: non-null, valid UTF-8."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    compute_fn: Callable[..., Sequence],
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``compute_fn`` returns as arrays, without a shuffle.

    ``compute_fn`` receives ``input_cols`` (default: the text) as Arrow arrays, in slices sized by
    the first input. Each row is evaluated once, no matter how often later steps use the columns.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0]):
                outputs = compute_fn(*(array[row_slice] for array in arrays))
                yield pa.record_batch(
                    list(outputs), schema=arrow_schema
                ).to_struct_array()

    aliased_cols = [
        column.alias(f"_{i}")
        for i, column in enumerate(input_cols or [sanitized_text()])
    ]
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(compute_annotations(F.struct(*aliased_cols))))
    )


def set_aside(
    docs: DataFrame, output_cols: Sequence[str] = ()
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Alias all columns except ``doc_id`` and ``text`` to avoid collisions with working columns.

    Also returns a function that restores the original column names and order on a result, followed
    by the result's ``output_cols``, which replace any input columns of the same name.
    """
    docs = docs.drop(*output_cols)
    original_names = docs.columns
    aliases = [
        name.lower() if name.lower() in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(original_names)
    ]

    def restore_columns(result: DataFrame) -> DataFrame:
        return result.select(*aliases, *output_cols).toDF(*original_names, *output_cols)

    return docs.toDF(*aliases), restore_columns


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Drop rows with a null id."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    ranked = docs.where(F.col("doc_id").isNotNull()).withColumn("copy", row_number)
    return ranked.where(F.col("copy") == 1).drop("copy")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``doc_id``."""
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    # Prefilter so the final sort sees about twice the sample size, regardless of the task count.
    prefiltered = df.where(sample_key <= (2 * max_rows + 100) / max(df.count(), 1))
    return prefiltered.orderBy(sample_key, *df.columns).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    Null ids and labels are skipped. If an id has several labels, the maximum is used.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sampled_labels = (
        sample_by_id(valid_labels, max_rows)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return deduplicate_by_id(texts.join(F.broadcast(sampled_labels), "doc_id"))
