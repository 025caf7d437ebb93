"""Source tables with synthetic edge cases: ties, boundary values, skewed keys and malformed text."""

from __future__ import annotations

from itertools import cycle
from math import nan
from pathlib import Path

import pyarrow as pa

from tests.helpers import copy_sources

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "007",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "\ttab ",
    '"',
    "é",
    "é",
    "𝒳",
    "￮",
]
EDGE_CASE_DATES = [
    "2017/12/31",
    "2017-12-31",
    "2018-01-01",
    "2016-02-29",
    "2017-02-29",
    "2017-03/04",
    " 2017-03-04",
    "2017-03-04\n",
    "2017-03-04 10:00:00",
    "2017-3-4",
    "２０１７-03-04",
    "1999-01-03",
    "",
    None,
]
CSV_RECORD_TEMPLATE = (
    "{},7,1e3,-.5,2.,+3,1200,6037,34000000,-118000000,{},{},60371234.56,2016-01-02,1950"
)
EDGE_CASE_LINES = [
    CSV_RECORD_TEMPLATE.format(1, 5000, '"a,""b"" "'),
    CSV_RECORD_TEMPLATE.format(2**63 - 1, '"5000"', " 007 "),
    CSV_RECORD_TEMPLATE.format(2**63, 5000, "x"),
    CSV_RECORD_TEMPLATE.format(-(2**63), '""', '""'),
    CSV_RECORD_TEMPLATE.format("", "", "back\\slash\\"),
    CSV_RECORD_TEMPLATE.format("1.0", 5000, "x"),
    *(
        CSV_RECORD_TEMPLATE.format(2, number, "x")
        for number in ("NaN", "1d", " 5", "0x10", "Infinity", ".", "1e", '"7,250"')
    ),
    *(
        CSV_RECORD_TEMPLATE.format(3, 5000, text)
        for text in ('"open', 'mid"dle', '"closed"early', '""""', "NULL", "#x")
    ),
    CSV_RECORD_TEMPLATE.format(4, 5000, "y" * 30_000),
    "," * 14,
    "," * 15,
    " ",
    None,
]


def _as_table_transform(mutate):
    def transform(table: pa.Table) -> pa.Table:
        records = table.to_pylist()
        mutate(records)
        return pa.Table.from_pylist(records, table.schema)

    return transform


def _add_parcel_edge_cases(records: list[dict]) -> None:
    for record, text in zip(records[::7], cycle(EDGE_CASE_TEXTS)):
        record.update(propertyzoningdesc=text, propertycountylandusecode=text)
    for record in records[1::3]:
        record.update(
            regionidzip=700001, latitude=34_100_000.0, longitude=-118_400_000.0
        )
    years = cycle([1906.5, 1907.0, 1949.0, 1949.5, 1959.0, 1976.0, 2015.0, 2016.0, nan])
    areas = cycle([49.0, 50.0, 360.0, 1241.0, 1566.0, 2037.0, 3855.0, 3863.0])
    blocks = cycle([60370000.0, 0.000001, 60371234.5, 60371234.123456, nan])
    for record, year, area, block in zip(records[2::11], years, areas, blocks):
        record.update(
            yearbuilt=year,
            calculatedfinishedsquarefeet=area,
            rawcensustractandblock=block,
        )
    for record, column in zip(
        records[5::13],
        cycle(["latitude", "longitude", "fips", "bathroomcnt", "taxamount"]),
    ):
        record[column] = nan
    for record in records:
        record["poolcnt"] = None
    records[-1].update(regionidzip=1, lotsizesquarefeet=nan, fips=6037.5)


def _add_sale_edge_cases(records: list[dict]) -> None:
    hot_key = max(
        records,
        key=lambda sale: sum(
            other["parcelid"] == sale["parcelid"] for other in records
        ),
    )["parcelid"]
    for record, text in zip(records[::5], cycle(EDGE_CASE_DATES)):
        record["transactiondate"] = text
    for record in records[1::3] + [
        sale for sale in records if sale["parcelid"] == hot_key
    ]:
        record.update(parcelid=hot_key, transactiondate="2017-09-30")
    for record in records[3::17]:
        record["logerror"] = 0.14


def _add_score_edge_cases(records: list[dict]) -> None:
    for record in records:
        record["linear_predictions"] = 0.25
        if record["split_name"] == "test":
            record["glm_predictions"] = nan
    records.append({**records[0], "score_id": -1, "split_name": "Train "})
    records += [dict(records[1]) for _ in range(len(records) // 2)]


def _add_line_edge_cases(records: list[dict]) -> None:
    max_line_id = max(record["line_id"] for record in records)
    for n, text in enumerate(EDGE_CASE_LINES, start=1):
        records.append(
            {
                "line_id": max_line_id + n,
                "file_name": f"awkward_{n}.csv",
                "line_text": text,
            }
        )


def _add_style_edge_cases(records: list[dict]) -> None:
    for record, text in zip(records, ["Unknown", "", " Padded ", "Twice", "Twice"]):
        record["architecturalstyledesc"] = text


def write_edge_case_sources(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in ``source_dir`` to ``target_dir``, injecting the edge cases."""
    mutators = {
        "properties_2017": _add_parcel_edge_cases,
        "predictions_2017": _add_sale_edge_cases,
        "model_scores": _add_score_edge_cases,
        "export_lines": _add_line_edge_cases,
        "architecturalstyletype": _add_style_edge_cases,
    }
    return copy_sources(
        source_dir,
        target_dir,
        **{name: _as_table_transform(mutate) for name, mutate in mutators.items()},
    )
