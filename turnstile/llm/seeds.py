"""Content-chosen places of texts, and those that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import settle


def slide_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive keys."""
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return keys


def batched(texts: Iterable[bytes], size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Lists of texts of about ``size`` bytes together, each with the number of texts before it."""
    group, held, before = [], 0, 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield before, group
            before, group, held = before + len(group), [], 0
    if group:
        yield before, group


def documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, body, text): the id with null as the smallest number, a hash of the text, and the text (null: empty)."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    doc = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(2**63)).cast("long"))
    return df.select(doc.alias("doc"), F.hash(text).alias("body"), text.alias("text"))


def doc_id(doc: Column | str = "doc") -> Column:
    """The id that :func:`documents` made ``doc`` of."""
    column = F.col(doc) if isinstance(doc, str) else doc
    return F.when(column != F.lit(-(2**63)).cast("long"), column)


def repeated(seeds: DataFrame, label: str) -> DataFrame:
    """The rows of ``seeds`` whose ``seed`` occurs in more than one row, written.

    All rows are shuffled once and only these are kept, so the many others never take disk space twice.
    """
    times = F.count(F.lit(1)).over(Window.partitionBy("seed"))
    return settle(seeds.withColumn("_times", times).where("_times > 1").drop("_times"), f"repeated-{label}")
