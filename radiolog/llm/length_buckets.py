"""Training batches of documents of similar length, with as little padding as possible.

All documents of a bucket are padded to the bucket's length. Dynamic programming over the
histogram of all lengths picks the bucket lengths with the least padding in total; each
bucket is then dealt into batches that stay within a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolog.llm.scratch import read_corpus_table, stored

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Rows that one task numbers at a time.
SHARD_ROWS = 10_000
#: Lengths up to 256 are told apart exactly, longer ones in 128 steps for each doubling,
#: so a histogram has some 3,000 lines for any corpus. A bucket may end with any line, at the
#: longest document in it.
_STEPS = 128


def token_count(text: Column) -> Column:
    """Words and single punctuation marks of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\w++|[^\w\s]")), F.lit(0)).cast("long")


def _rounded_up(length: Column) -> Column:
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 7, F.lit(0)))
    return F.greatest(F.ceil(length / step) * step, F.lit(1)).cast("long")


def optimal_buckets(histogram: list[tuple[int, int, int]], buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` bucket lengths with the least padding, from lines of
    (length, documents, tokens in them), each document going to the next longer bucket."""
    histogram = sorted(histogram)
    if not histogram:
        return []
    ends = np.array([x[0] for x in histogram], dtype=float)
    documents = np.concatenate([[0], np.cumsum([x[1] for x in histogram], dtype=float)])
    tokens = np.concatenate([[0], np.cumsum([x[2] for x in histogram], dtype=float)])
    n = len(ends)
    best, choices = np.concatenate([[0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        following, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        following[0] = 0
        for j in range(1, n + 1):
            cost = best[:j] + ends[j - 1] * (documents[j] - documents[:j]) - (tokens[j] - tokens[:j])
            choice[j] = int(cost.argmin())
            following[j] = cost[choice[j]]
        best = following
        choices.append(choice)
    result, j = [], n
    for choice in reversed(choices):
        if j:
            result.append(int(ends[j - 1]))
            j = choice[j]
    return result[::-1]


def pack_by_length(documents: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Deal ``documents`` (``doc_id``, ``n_tokens``) into batches.

    Adds ``bucket_tokens`` (the padded length), ``batch`` (numbered from 0 in each bucket)
    and ``slot`` (place in the batch). ``batch_tokens`` limits padded tokens in a batch;
    a longer document is a batch of its own. Null lengths count as 0, and documents
    without tokens take part in the shortest bucket. Repeated rows are dealt one by one.
    Existing columns with the new names are replaced; other columns are kept.
    """
    documents = documents.drop("bucket_tokens", "batch", "slot")
    documents = stored(documents.withColumn("n_tokens", F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))))
    lines = documents.groupBy(_rounded_up(F.col("n_tokens")).alias("length")).agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"), F.max("n_tokens").alias("longest")
    ).collect()
    lengths = optimal_buckets([(max(r.longest, 1), r.n, r.tokens) for r in lines], buckets)
    shards = max(1, sum(r.n for r in lines) // SHARD_ROWS)
    ends = F.array(*[F.lit(x).cast("long") for x in lengths]).cast("array<long>")
    dealt = documents.withColumn("bucket_tokens", F.filter(ends, lambda x: x >= F.col("n_tokens"))[0])
    dealt = dealt.withColumn("_shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))

    place = ["bucket_tokens", "_shard"]
    counts = dealt.groupBy(*place).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("bucket_tokens").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*place, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy(*place).orderBy("doc_id", "n_tokens")) - 1
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")), F.lit(1))
    rows = dealt.withColumn("_number", number).join(starts, place).withColumn("_number", F.col("_number") + F.col("_start"))
    rows = rows.withColumn("batch", F.floor(F.col("_number") / room)).withColumn("slot", (F.col("_number") % room).cast("int"))
    return rows.select(*documents.columns, "bucket_tokens", "batch", "slot")


def training_batches(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data root in training batches of similar lengths."""
    documents = read_corpus_table(spark, root, "documents")
    return pack_by_length(documents.select("doc_id", token_count(F.col("text")).alias("n_tokens")))
