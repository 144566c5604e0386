"""Mixes sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised.  The exponent is bisected
to meet a target entropy, or to flatten as far as a limit on repetition
allows.  The weights then become a selection of documents: each source is cut
into blocks, every pass over the source takes them in a new random order, and
the last, unfinished pass ends in the block where the budget is spent.  Every
reading has a place from 0 to about 1: sorted by it, the sources are mixed at
their weights from the first document to the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.tables import saved

#: Tokens of one block, about.
BLOCK_TOKENS = 50_000
STEPS = 30


def find_exponent(sources: DataFrame, entropy: float | None = None, most_passes: float | None = None) -> float:
    """Exponent for ``sources`` (one row each, with its ``share`` of all tokens).

    With ``entropy`` (in nats): the largest exponent whose weights reach it.
    Else the smallest with which no source is read more than ``most_passes``
    times as often as the least repeated one.  Entropy and repetition both
    fall as the exponent grows; a target out of reach gives the nearer end.
    """

    def too_flat(exponent: float) -> bool:
        weight = F.pow("share", F.lit(exponent))
        total, inner, least, most = sources.agg(
            F.sum(weight), F.sum(weight * F.log(weight)), F.min(weight / F.col("share")), F.max(weight / F.col("share"))).first()
        if entropy is not None:
            return math.log(total) - inner / total >= entropy
        return most / least > most_passes

    if not too_flat(0.0):
        return 0.0
    if too_flat(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, entropy: float | None = None, most_passes: float = 4.0, budget: int | None = None,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``mix_passes``, how often each document is read, and ``mix_places``, where; those never read are left out.

    ``mix_places`` has the place of every reading in ascending order; documents
    of one block share theirs.

    ``budget`` is the number of tokens (words) to select; without it the least
    repeated source is read exactly once, so that every document stays.  A
    null source is a source of its own, an empty or null text counts one
    token, and repeated rows are selected alike.  A source's selection misses
    its budget by less than one block.  Columns whose names begin with
    ``mix_`` are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    sized = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("mix_source"),
        F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)).alias("mix_row"),
        F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))).alias("n"))
    sized = saved(sized.groupBy("mix_source", F.pmod("mix_row", F.lit(1_000_003)).alias("cell")).agg(F.sum("n").alias("n")),
                  "source_cells")
    totals = sized.groupBy("mix_source").agg(F.sum("n").alias("tokens"))
    everything = totals.agg(F.coalesce(F.sum("tokens"), F.lit(1))).first()[0]
    sources = saved(totals.withColumn("share", F.col("tokens") / everything), "source_shares")
    exponent = 1.0 if sources.isEmpty() else find_exponent(sources, entropy, most_passes)

    weight = F.pow("share", F.lit(exponent))
    total, least = sources.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    passes = weight / F.col("share") / F.lit(least) if budget is None else weight / F.lit(total) * budget / F.col("tokens")
    planned = sources.select("mix_source", "tokens", F.round(passes, 9).alias("passes"),
                             F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("mix_blocks"))

    blocks = (sized.join(planned, "mix_source").groupBy("mix_source", F.pmod("cell", "mix_blocks").alias("mix_block"))
              .agg(F.sum("n").alias("n"), F.first("tokens").alias("tokens"), F.first("passes").alias("passes")))

    def draw(turn: Column) -> Column:
        """A block's random number in one pass; a pass takes its blocks in this order."""
        return F.xxhash64("mix_block", turn, F.lit(seed))

    order = Window.partitionBy("mix_source").orderBy(draw(F.floor("passes")), "mix_block")
    before = F.sum("n").over(order) - F.col("n")
    left = (F.col("passes") - F.floor("passes")) * F.col("tokens") - before
    blocks = saved(blocks.select("mix_source", "mix_block", F.floor("passes").alias("mix_whole"),
                                 F.least(F.lit(1.0), F.greatest(F.lit(0.0), left / F.col("n"))).alias("mix_part")), "mix_blocks")

    row = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    placed = (docs.withColumn("mix_source", F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")))
              .join(planned.select("mix_source", "mix_blocks", "passes"), "mix_source")
              .withColumn("mix_block", F.pmod(F.pmod(row, F.lit(1_000_003)), "mix_blocks"))
              .join(blocks, ["mix_source", "mix_block"]))
    drawn = F.pmod(F.xxhash64(row, F.lit("last pass")), F.lit(1_000_000)) / 1_000_000 < F.col("mix_part")
    places = F.transform(F.sequence(F.lit(0).cast("long"), F.col("mix_passes") - 1),
                         lambda turn: (turn + draw(turn) / F.lit(2.0 ** 64) + 0.5) / F.col("passes"))
    return (placed.withColumn("mix_passes", F.col("mix_whole") + drawn.cast("long")).where("mix_passes > 0")
            .select(*docs.columns, "mix_passes", places.alias("mix_places")))
