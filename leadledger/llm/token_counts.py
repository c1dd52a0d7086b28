"""Exact token counts for full texts.

An Arrow UDF encodes texts in batches of equal byte size, splitting long texts at tokenizer boundaries, and returns only
the counts to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from leadledger.llm.columns import clean_text
from leadledger.llm.segments import BATCH_BYTES
from leadledger.llm.tokenizer_files import TokenizerFile
from leadledger.operators.arrow_tasks import arrow_udf


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count the bytes and tokens in each row's text without a shuffle, adding or replacing `n_bytes` and `n_tokens`.

    Token counts match the `tokenizers` library on the full text, excluding BOS and EOS. Null text is treated as empty,
    so both counts are 0. Duplicate rows are counted separately. Long texts are never truncated; they are encoded in
    chunks of up to about `batch_bytes`.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        TokenizerFile(tokenizer_file, batch_bytes)
    )
    count_udf = arrow_udf(
        docs.sparkSession, lambda texts: tokenizer.value.count(texts), "long"
    )
    n_bytes = coalesce(octet_length(text_column), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(clean_text(text_column))}
    )
