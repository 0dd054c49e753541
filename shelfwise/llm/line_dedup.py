"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm.tables import put_back, saved, set_aside

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(text: str | None) -> list[int | None]:
    """A signed 64-bit hash per line's key; None for a line without one.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased.
    """
    lines = (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
    keys = (line.strip(WHITE_SPACE) for line in lines)
    return [xxhash.xxh3_64_intdigest(key) - (1 << 63) if key else None for key in keys]


def drop_shared_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    ``docs`` has ``doc_id`` and ``text``. Returns its rows and columns, with
    ``text`` rebuilt from the lines that stay, in order, and ``n_lines`` (before
    dropping) and ``n_dropped`` added, replacing columns of those names. Each
    row counts as a document, repeated rows too; a key counts once per row.
    Lines of white space alone always stay. A null text is one empty line and
    comes back empty.

    Only hashes are shuffled to be counted, and counts combine before the
    shuffle. The lines to drop return to each document as hashes, found by a
    hash of the row. Two different lines are taken for the same with
    probability 2**-64.
    """
    ship_by_value(__name__)

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (key, line)
                for key, text in zip(batch["row_key"].tolist(), batch["text"].tolist())
                for line in set(line_hashes(text)) - {None}
            ]
            yield pd.DataFrame(rows, columns=["row_key", "line"])

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuild(texts: pd.Series, shared_lines: pd.Series) -> pd.DataFrame:
        rows = []
        for text, shared in zip(texts, shared_lines):
            lines = (text or "").split("\n")
            stay = lines
            if shared is not None:
                drop = set(shared.tolist())
                stay = [line for line, key in zip(lines, line_hashes(text)) if key not in drop]
            rows.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    row_key = F.xxhash64("doc_id", "text")
    lines = saved(
        docs.select(row_key.alias("row_key"), "text").mapInPandas(hashes, "row_key long, line long")
    )
    shared = saved(lines.groupBy("line").count().where(F.col("count") >= min_docs).select("line"))
    per_row = saved(lines.join(shared, "line").groupBy("row_key").agg(F.collect_set("line").alias("shared_lines")))
    keyed = set_aside(docs, "doc_id", "text").withColumn("row_key", row_key)
    # Most documents of a large corpus share some line, so both sides are dealt by key at every size.
    rebuilt = (
        keyed.join(per_row.hint("merge"), "row_key", "left")
        .withColumn("rebuilt", rebuild("text", "shared_lines"))
        .withColumns({name: F.col(f"rebuilt.{name}") for name in ("text", "n_lines", "n_dropped")})
    )
    return put_back(rebuilt, docs.columns, ("doc_id", "text"), ("n_lines", "n_dropped"))
