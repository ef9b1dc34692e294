"""Backward as-of lookups: the latest reference date on or before each probe date.

Spark has no as-of join in the DataFrame API, so the lookup is a union of probes
and reference dates followed by a running ``last`` over a window ordered by
date, with reference rows sorting before probes on equal dates. Partitioned by a
key (a symbol) this is one sort per key; for a market-wide calendar the window
is unpartitioned, which is bounded by the number of distinct dates, never by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def asof_backward(probes: DataFrame, reference: DataFrame, probe_date: str, ref_date: str,
                  out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the greatest ``ref_date`` of the same keys that is <= ``probe_date``.

    ``probes`` rows are kept one for one; NULL when no reference date precedes.
    """
    keys = list(keys)
    pcols = probes.columns
    types = {f.name: f.dataType.simpleString() for f in probes.schema.fields}
    ref_select = ", ".join([*(f"CAST(NULL AS {types[c]}) AS {c}" if c not in keys else c for c in pcols)])
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    text = (
        f"WITH both AS ("
        f"SELECT {', '.join(pcols)}, {probe_date} AS _d, 1 AS _side, CAST(NULL AS DATE) AS _ref FROM {{p}} "
        f"UNION ALL SELECT {ref_select}, _d, 0 AS _side, _d AS _ref FROM "
        f"(SELECT DISTINCT {', '.join([*keys, f'{ref_date} AS _d'])} FROM {{r}})) "
        f"SELECT {', '.join(pcols)}, {out} FROM (SELECT *, last(_ref, true) OVER ({part}ORDER BY _d, _side "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {out} FROM both) WHERE _side = 1")
    return probes.sparkSession.sql(text, p=probes, r=reference)
