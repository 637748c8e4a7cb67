"""Builders for small test DataFrames and release files. All places and prices are synthetic."""

from pathlib import Path

from pricepanel.runtime.session import create_local_df
from pricepanel.schema import (
    MODEL_NODES,
    QUOTATIONS,
    VALUATION_REQUESTS,
    ZONE_SNAPSHOTS,
    column_names,
)

DEFAULT_LOCATION = dict(
    province="AA", town_code="M1", town="ALTO", band="B", zone_code="B1", zone_id="Z1"
)
QUOTE_HEADER = (
    "Prov;Comune_amm;Comune_descrizione;Fascia;Zona;LinkZona;Cod_Tip;Descr_Tipologia;Stato;"
    "Compr_min;Compr_max;Loc_min;Loc_max;"
)
ZONE_HEADER = "Comune_descrizione;Fascia;Zona;LinkZona;Zona_Descr;"


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(c) for c in column_names(schema)] for row in rows], schema
    )


def period_fields(period):
    return dict(year=period // 10, semester=period % 10, period=period)


def semester(step):
    """Return the period ``step`` semesters after 2020/1."""
    return (2020 + step // 2) * 10 + step % 2 + 1


def make_quote(period, low=100.0, high=200.0, **changes):
    type_fields = dict(type_code="20", type_name="Flats", cond="NORMALE")
    return {
        **period_fields(period),
        **DEFAULT_LOCATION,
        **type_fields,
        "sale_min": low,
        "sale_max": high,
        **changes,
    }


def make_quotes_df(spark, *rows):
    """Create a quotations DataFrame, assigning ``src_row`` in argument order."""
    return make_df(
        spark, [{"src_row": n, **row} for n, row in enumerate(rows, 1)], QUOTATIONS
    )


def generate_quotes_df(spark, n_zones, n_periods, n_repeats=0):
    """Generate one quotation per zone and period, plus ``n_repeats`` more for the first zone."""
    n_base_rows = n_zones * n_periods
    step_expr = f"id % {n_periods}"
    return spark.range(0, n_base_rows + n_repeats, numPartitions=8).selectExpr(
        "id AS src_row",
        f"int((2020 + {step_expr} div 2) * 10 + {step_expr} % 2 + 1) AS period",
        "'AA' AS province",
        "'B' AS band",
        f"concat('Z', if(id < {n_base_rows}, id div {n_periods}, 0)) AS zone_id",
        "'20' AS type_code",
        "'NORMALE' AS cond",
        "double(100 + id % 7) AS sale_min",
        "double(200 + id % 11) AS sale_max",
    )


def snapshot(period, **changes):
    return {
        **period_fields(period),
        **DEFAULT_LOCATION,
        "zone_name": "'CENTRE'",
        **changes,
    }


def make_snapshots_df(spark, *rows):
    return make_df(spark, rows, ZONE_SNAPSHOTS)


def make_request(**changes):
    return {
        "town": "alto",
        "zone_code": "b1",
        "type_query": "20",
        "area": 10.0,
        **changes,
    }


def requests(spark, *rows):
    rows_with_ids = [{"request_id": n, **row} for n, row in enumerate(rows, 1)]
    return make_df(spark, rows_with_ids, VALUATION_REQUESTS)


def make_leaf_node(node_id, model_name, value, tree_no=0, is_root=True):
    return dict(
        node_id=node_id,
        model_name=model_name,
        tree_no=tree_no,
        is_root=is_root,
        is_leaf=True,
        feature="",
        threshold=0.0,
        left_values=[],
        right_values=[],
        missing_left=False,
        left_id=node_id,
        right_id=node_id,
        leaf_value=value,
    )


def make_constant_model_nodes(spark, low=0.0, middle=0.0, high=0.0):
    """Create the nodes of three quantile models that each predict a constant log change."""
    rows = [
        make_leaf_node(1, "q10_min", low),
        make_leaf_node(2, "q50_mid", middle),
        make_leaf_node(3, "q90_max", high),
    ]
    return make_df(spark, rows, MODEL_NODES)


def quote_line(low="100", high="200", zone_id="Z1"):
    return f"AA;M1;CITTÀ ALTA;B;B1;{zone_id};20;Flats;NORMALE;{low};{high};;;"


def write_release(
    release_dir, file_name, period, *lines, header=QUOTE_HEADER, line_end="\n"
):
    """Write a Latin-1 release file. The banner omits the period if none is given."""
    banner = f"Listino - Semestre {period // 10}/{period % 10}" if period else "Listino"
    Path(release_dir).mkdir(parents=True, exist_ok=True)
    Path(release_dir, file_name).write_bytes(
        line_end.join([banner, header, *lines, ""]).encode("latin-1")
    )
    return str(release_dir)


def values(df, *columns, by=None):
    """Collect the given columns in sorted order, as tuples or as scalars for a single column."""
    rows = df.orderBy(*(by or columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
