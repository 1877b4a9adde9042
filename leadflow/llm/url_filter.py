"""URL filters: apply nested allow and block rules to pages with a sort-merge range join.

Reversing a host (``www.example.com`` to ``com.example.www.``) turns "this host
and all its subdomains" into a prefix, and all keys with one prefix lie next to
each other in sorted order. Pages and rules are sorted together by that key. One
sweep over them keeps a stack of the rules whose interval is still open, so the
rules that fit a page's host are those on the stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import extend, spare_name

#: Pages that one part of the sorted keys holds, on average, and the most parts; beyond them, parts grow.
PART_PAGES = 50_000
MOST_PARTS = 10_000
#: Keys looked at for each cut, and in all.
_SAMPLE_PER_CUT = 50
_MOST_KEYS = 200_000
_LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is NULL or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge pages in key order. ``open_rules`` holds the nested host intervals around the current key."""
    open_rules: list[tuple[str, dict[str, tuple[str, str]]]] = []
    part = None
    for batch in batches:
        rules, verdicts, keep = [], [], []
        names = ("_part", "_host_key", "_path", "_rule", "_verdict")
        for i, (at, key, path, rule, verdict) in enumerate(zip(*(batch.column(c).to_pylist() for c in names))):
            if at != part:
                part, open_rules = at, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, {}))
                old = open_rules[-1][1].get(path)
                open_rules[-1][1][path] = (rule, verdict if old is None else max(old[1], verdict))
                continue
            fits = [(len(r), depth, r, v) for depth, (_, own) in enumerate(open_rules) for start, (r, v) in own.items() if path.startswith(start)]
            _, _, found, says = max(fits, default=(0, 0, None, default))
            keep.append(i)
            rules.append(found)
            verdicts.append(says)
        pages = batch.take(pa.array(keep, pa.int64())).drop_columns(list(names))
        yield pa.RecordBatch.from_arrays([*pages.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                         names=[*pages.schema.names, "rule", "verdict"])


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains if the page's path
    starts with the rule's path. The longest fitting rule (host and path
    together; the deeper host on a tie) decides; ``rule`` is its text. Pages
    that no rule fits have a NULL ``rule`` and the ``default`` verdict. If a
    rule is given twice with both verdicts, it blocks.

    NULL and malformed URLs have an empty host, which no rule fits. Repeated
    pages are judged alike. Columns of the added names are replaced; rules with
    a NULL are left out.

    The keys are cut into parts of about equal size at sampled keys. A page's
    key ends in its path and a random number, so a host with very many pages
    spreads over many parts. The driver sees a bounded number of keys. Every rule goes to the parts that its interval
    touches.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    prefix = spare_name(pages.columns, "_c")
    own = {c: f"{prefix}{i}" for i, c in enumerate(kept)}
    host, path = host_and_path(F.col(url))
    rows = (pages.select(*[F.col(c).alias(own[c]) for c in kept], host.alias("host"), path.alias("_path"))
            .withColumn("_host_key", _reversed(F.col("host"))).withColumn("path", F.col("_path")))
    key = F.concat_ws("\x00", "_host_key", "_path", F.hex(F.xxhash64(*[own[c] for c in kept])))

    n_parts = min(MOST_PARTS, max(1, rows.count() // PART_PAGES))
    wanted = min(n_parts * _SAMPLE_PER_CUT, _MOST_KEYS)
    sample = sorted(r[0] for r in rows.select(key.alias("k")).orderBy(F.xxhash64("k")).limit(wanted).collect()) if n_parts > 1 else []
    cuts = np.array([sample[i * len(sample) // n_parts].encode() for i in range(1, n_parts)], dtype=object)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, np.array([k.encode() for k in keys], dtype=object), side="right").astype(np.int32))

    given = rules.select(F.lower("host").alias("host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict")).dropna().distinct()
    copies = (given.select(_reversed(F.col("host")).alias("_host_key"), "_path", "_verdict", F.concat("host", "_path").alias("_rule"))
              .withColumn("_part", F.explode(F.sequence(part_of("_host_key"), part_of(F.concat("_host_key", F.lit(_LAST)))))))
    both = rows.withColumn("_part", part_of(key)).unionByName(copies, allowMissingColumns=True)
    ordered = both.repartition("_part").sortWithinPartitions("_part", "_host_key", F.col("_rule").isNull())
    schema = extend(ordered.drop("_part", "_host_key", "_path", "_rule", "_verdict").schema, "rule string, verdict string")
    judged = ordered.mapInArrow(lambda batches: _sweep(batches, default), schema)
    return judged.select([F.col(own[c]).alias(c) for c in kept] + ["host", "path", "rule", "verdict"])
