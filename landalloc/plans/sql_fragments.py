"""Building blocks of the reference SQL that states what the jobs return.

The SQL is plain, single-machine SQL (it runs in DuckDB over the tables registered as
views under their names) and serves to check the Spark jobs on small data. It is
written from the same rules as the jobs, not derived from their plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from landalloc import settings as S


def year_list(years: Sequence[int] = S.DEFAULT_YEARS) -> str:
    return ", ".join(str(y) for y in years)


def surviving_rows_ctes(years: Sequence[int] = S.DEFAULT_YEARS, source: str = "land_alloc") -> str:
    """CTEs ending in ``alloc_rows``: listed-year rows, decoded, with both ids, NaN as null."""
    return f"""
WITH kept AS (
    SELECT scenario, region, land_allocation AS label, year,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           string_split(land_allocation, '_') AS t
    FROM {source}
    WHERE year IN ({year_list(years)})
),
decoded AS (
    SELECT scenario, region, label, year, value, t,
           coalesce(t[2] IN ('Tuber', 'grass', 'tree'), false) AS compound
    FROM kept
),
parts AS (
    SELECT scenario, region, year, value,
           CASE WHEN compound THEN t[1] || '_' || t[2] ELSE t[1] END AS base_class,
           CASE WHEN compound THEN t[3] ELSE t[2] END AS basin,
           CASE WHEN list_contains(t, 'IRR') THEN '_IRR'
                WHEN list_contains(t, 'RFD') THEN '_RFD' ELSE '' END AS use_suffix
    FROM decoded
    WHERE label IS NOT NULL AND len(t) >= 2 AND (NOT compound OR len(t) >= 3)
),
region_last AS (
    SELECT gcam_region_name, gcam_region_id,
           row_number() OVER (PARTITION BY gcam_region_name ORDER BY line_no DESC) AS rn
    FROM region_ref WHERE gcam_region_name IS NOT NULL
),
region_ids AS (
    SELECT gcam_region_name, gcam_region_id AS region_id FROM region_last WHERE rn = 1 AND gcam_region_id IS NOT NULL
),
basin_last AS (
    SELECT glu_name, basin_id,
           row_number() OVER (PARTITION BY glu_name ORDER BY line_no DESC) AS rn
    FROM basin_ref WHERE glu_name IS NOT NULL
),
basin_ids AS (
    SELECT glu_name, basin_id AS metric_id FROM basin_last WHERE rn = 1 AND basin_id IS NOT NULL
),
alloc_rows AS (
    SELECT p.scenario, p.region AS gcam_region_name, p.basin AS glu_name, r.region_id, b.metric_id,
           p.base_class, p.use_suffix, p.base_class || p.use_suffix AS landclass, p.year, p.value
    FROM parts p
    JOIN region_ids r ON p.region = r.gcam_region_name
    JOIN basin_ids b ON p.basin = b.glu_name
)"""


def year_sums(years: Sequence[int] = S.DEFAULT_YEARS, value: str = "value") -> str:
    """One ``coalesce(sum(...) FILTER (WHERE year = y), 0.0) AS y<year>`` per year."""
    return ",\n       ".join(
        f"coalesce(sum({value}) FILTER (WHERE year = {y}), 0.0) AS {S.year_column(y)}" for y in years
    )


def matrix_cte(by_scenario: bool = False, years: Sequence[int] = S.DEFAULT_YEARS) -> str:
    """CTE ``matrix`` (appended after :func:`surviving_rows_ctes`)."""
    scen = "scenario, " if by_scenario else ""
    return f""",
matrix AS (
    SELECT {scen}gcam_region_name, glu_name, region_id, metric_id, landclass,
           {year_sums(years)}
    FROM alloc_rows
    GROUP BY {scen}gcam_region_name, glu_name, region_id, metric_id, landclass
)"""


def shares_cte(name: str, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD, source: str = "observed_cover") -> str:
    """CTE ``name`` with ``region_id``, ``metric`` and ``frac_<class>`` per observed subregion."""
    sums = ", ".join(
        f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0) AS s_{c}" for c in classes
    )
    total = " + ".join(f"s_{c}" for c in classes)
    fracs = ", ".join(
        f"CASE WHEN ({total}) = 0 THEN 0.0 ELSE s_{c} / ({total}) END AS frac_{c}" for c in classes
    )
    return f"""{name}_sums AS (
    SELECT region_id, {metric}, {sums}
    FROM {source}
    WHERE region_id IS NOT NULL AND {metric} IS NOT NULL
    GROUP BY region_id, {metric}
),
{name} AS (
    SELECT region_id, {metric}, {fracs} FROM {name}_sums
)"""


def split_select(source: str, shares: str, target: str, classes: Sequence[str], columns: Sequence[str],
                 scaled: Sequence[str], metric: str = S.BASIN_ID_FIELD) -> str:
    """``UNION ALL`` of one block per class for the target rows, then the other rows."""
    blocks = []
    for c in classes:
        cols = []
        for col in columns:
            if col == S.LANDCLASS:
                cols.append(f"'{c}' AS {S.LANDCLASS}")
            elif col in scaled:
                cols.append(f"p.{col} * s.frac_{c} AS {col}")
            else:
                cols.append(f"p.{col}")
        blocks.append(
            f"SELECT {', '.join(cols)} FROM {source} p LEFT JOIN {shares} s "
            f"ON p.region_id = s.region_id AND p.metric_id = s.{metric} WHERE p.landclass = '{target}'"
        )
    keep = ", ".join(columns)
    blocks.append(f"SELECT {keep} FROM {source} WHERE landclass IS DISTINCT FROM '{target}'")
    return "\nUNION ALL\n".join(blocks)


def projected_columns(years: Sequence[int] = S.DEFAULT_YEARS, scenario_last: bool = True) -> list[str]:
    base = [S.REGION_NAME, S.BASIN_NAME, S.REGION_ID, S.METRIC_ID, S.LANDCLASS]
    return base + [S.year_column(y) for y in years] + (["scenario"] if scenario_last else [])
