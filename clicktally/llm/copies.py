"""Find every occurrence of a keyed run but the first, without gathering a key's rows.

A run is a stretch of a document: ``size`` places from ``at`` on.  Its key is
``anchor`` and ``content``; runs with equal keys hold the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RUNS = "anchor long, content long, doc_id long, at long, size long"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _copies(runs: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """``runs`` sorted without rows that repeat whole, and which of them copy the row before."""
    runs = runs.sort_values(["anchor", "content", "doc_id", "at"], ignore_index=True)
    a, c, d, p = (runs[x].to_numpy() for x in ("anchor", "content", "doc_id", "at"))
    same = np.zeros(len(runs), dtype=bool)
    same[1:] = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
    once = np.ones(len(runs), dtype=bool)
    once[1:] = ~(same[1:] & (d[1:] == d[:-1]) & (p[1:] == p[:-1]))
    return runs[once], same[once]


def joined(copies: pd.DataFrame) -> pd.DataFrame:
    """Copied runs with those that follow on each other made one."""
    if copies.empty:
        return copies[["doc_id", "at", "size"]]
    copies = copies.sort_values(["doc_id", "at"], ignore_index=True)
    d, p, n = (copies[x].to_numpy() for x in ("doc_id", "at", "size"))
    new = np.ones(len(copies), dtype=bool)
    new[1:] = (d[1:] != d[:-1]) | (p[1:] != p[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": d[first], "at": p[first], "size": np.add.reduceat(n, first)})


def sifted(runs: pd.DataFrame) -> pd.DataFrame:
    """First runs as they are; later copies joined up, without anchor.

    What one batch can tell needs no shuffle, and a run that most documents
    share leaves a batch once.
    """
    runs, copy = _copies(runs)
    known = joined(runs[copy])
    spread = (known.doc_id.to_numpy().astype(np.uint64) * _MIX).view(np.int64)
    known = known.assign(anchor=spread, content=np.int64(0)).assign(size=-known["size"])
    return pd.concat([runs[~copy], known])[["anchor", "content", "doc_id", "at", "size"]]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted runs to copied strings (anchor null) and first runs that share their anchor.

    Only the last first run is held from batch to batch, however many share it.
    """
    held, shared = pd.DataFrame(), False
    for batch in batches:
        if batch.empty:
            continue
        known = batch["size"] < 0
        yield batch[known].assign(anchor=None, size=-batch["size"][known])[["anchor", "doc_id", "at", "size"]]
        runs, copy = _copies(pd.concat([held, batch[~known]]))
        if runs.empty:
            continue
        yield runs[copy].assign(anchor=None)[["anchor", "doc_id", "at", "size"]]
        first = runs[~copy]
        anchor = first["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        before, after = np.append([shared], same), np.append(same, [False])
        yield first[(before | after) & (np.arange(len(first)) < len(first) - 1)][["anchor", "doc_id", "at", "size"]]
        held, shared = first.iloc[-1:], bool(before[-1])
    if shared:
        yield held[["anchor", "doc_id", "at", "size"]]


def compared(runs: DataFrame) -> DataFrame:
    """Later copies among ``runs`` (anchor null), and first runs that share their anchor.

    Copies come as doc_id, at and size, those that follow on each other partly
    joined.  Pass each batch of ``runs`` through :func:`sifted` first.
    """
    return (runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "at")
            .mapInPandas(_compared, "anchor long, doc_id long, at long, size long"))
