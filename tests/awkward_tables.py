"""A full set of tiny input tables covering edge cases. All rows, including malformed text, are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

from herdline.sources.tables import table_path
from tests.builders import (
    HEADER,
    box,
    county,
    feature,
    figure,
    month,
    report,
    make_response,
    ring,
    trade,
    write_table,
)

CALVES = '0102.29.20 - Calves, under 40" tall'
MARES = "0101.21.00.00 - Mares, élite"
BISON = "0102.39.10 - Bison"
QUOTED_CALVES = '"0102.29.20 - Calves, under 40"" tall"'


def write_edge_case_tables(folder: Path) -> str:
    """Write all tables to a folder and return its path."""
    tables = {
        "commodity_lookup": [
            {"commodity": commodity, "commodity_label": label}
            for commodity, label in {
                CALVES: "calf_young",
                MARES: "mare",
                "B": "mare",
                BISON: None,
            }.items()
        ],
        "trade_records": _trade_records(),
        "trade_reports": _trade_reports(),
        "census_records": _census_records(),
        "census_responses": _census_responses(),
        "county_boundaries": _counties(),
        "county_features": _features(),
        "region_boundaries": _regions(),
    }
    for name, rows in tables.items():
        write_table(Path(table_path(str(folder), name)), name, rows)
    return str(folder)


def _trade_records() -> list[dict]:
    def make_monthly_series(
        state: str, quantities: list[int], **overrides
    ) -> list[dict]:
        return [
            trade(
                month(offset),
                state,
                CALVES,
                quantity * (90 + offset),
                quantity,
                **overrides,
            )
            for offset, quantity in enumerate(quantities)
        ]

    return [
        *make_monthly_series("Montana", [7] * 60),
        *make_monthly_series(
            "Évora",
            [10**9] * 20 + [3 * 10**9] * 40,
            received_at=datetime(2024, 12, 31, 23, 59),
        ),
        *make_monthly_series("Idaho", [offset % 12 for offset in range(60)]),
        *make_monthly_series("Utah", [4] * 30 + [90] + [4] * 29),
        *make_monthly_series("idaho", [0] * 15, flow_type="Import"),
        *make_monthly_series(
            "", [5, 0, 0, 9], animal_type="Equine", flow_type="Transit"
        ),
        *[trade(record_id=9000, value=2**40, quantity=3)] * 3,
        trade(value=2**40, quantity=3),
        trade(date(2019, 9, 30)),
        trade(date(2019, 10, 1), received_at=datetime(2019, 12, 31, 23, 59, 59)),
        trade(date(2019, 10, 31), received_at=datetime(2020, 1, 1)),
        trade(date(2024, 9, 30), commodity=MARES),
        trade(date(2024, 10, 1)),
        trade(None),
        trade(None),
        trade(state=None),
        trade(value=None),
        trade(value=0),
        trade(value=-1),
        trade(quantity=None),
        trade(quantity=-1),
        trade(value=-1, quantity=None),
        trade(animal_type=None),
        trade(flow_type=None, commodity=MARES),
        *(
            trade(commodity=text)
            for text in (
                None,
                "",
                " ",
                "b",
                BISON,
                "1.2 - Two groups",
                "1.2.3",
                "x" * 9000,
            )
        ),
        trade(commodity="1.2.3.4.5 - Five groups", value=None),
    ]


def _trade_reports() -> list[dict]:
    line = f"2020-01-01,{QUOTED_CALVES},Idaho,100,2"
    return [
        report(
            line,
            line,
            "",
            "   ",
            "2020-01-01,B, Idaho ,+5,-0",
            '"Figures, all provisional"',
        ),
        report(
            line,
            line,
            "",
            "   ",
            "2020-01-01,B, Idaho ,+5,-0",
            '"Figures, all provisional"',
        ),
        report(line.replace("100", "70"), received_at=datetime(2019, 1, 1)),
        report(line.replace("100", "80"), received_at=datetime(2025, 1, 1)),
        report(
            "2020-02-30,B,Idaho,1,1",
            "2020-2-01,B,Idaho,1,1",
            " 2020-02-01,B,Idaho,1,1",
            "\t",
            ",,,,",
        ),
        report(
            "2020-03-01,B,Idaho,9223372036854775808,1.0",
            '2020-03-01,B,"",1e3, 4',
            "2020-03-01,B",
        ),
        report(
            "2020-04-01,B,C:\\pen\\,1,1,surplus,fields",
            f"2020-04-01,\"{'long, ' * 9000}\",Idaho,1,1",
        ),
        report(line, animal_type="Yak / hybrid+", flow_type="100% é"),
        report(
            content='\ufeff"Open quote\r\n\r\n"State",Unit,Period,Value ($),Commodity\r\nUtah,,2020-01-01,7,B'
        ),
        report(content=f"{HEADER}\n{HEADER}\n{HEADER}\n{line}"),
        report(content=f"\n{HEADER}\n{line}\n"),
        *(
            report(content=text)
            for text in (
                None,
                None,
                "",
                "",
                "Only a title",
                f"Title\n{HEADER}",
                "Title\n \n",
            )
        ),
    ]


def _county_totals() -> list[dict]:
    values = ["12d", "0x1F", "inf", "NaN", "", None, "-3.5", "0", ".5", " 1.2e+04 "]
    return [
        figure("30", "001", "40,000"),
        figure("30", "3", "30,000"),
        figure("30", "005", "1,234,567"),
        figure("30", "007", "50,000", state_name=None),
        figure("30", "009", "   (D)"),
        figure("30", "011", "(D)"),
        figure("30", "013", "(D)", district_code=None),
        figure("30", "015", "60,000"),
        figure("30", "017", "(D)"),
        figure("16", "001", "31,000", state_name="IDAHO"),
        figure("1", "1", "12", state_name="ÉVORA"),
        figure("02", "013", "50,000", state_name="ALASKA"),
        figure("30", "", "9"),
        figure("30", "0011", "9"),
        figure("30", None, "9"),
        figure(None, "001", "9"),
        figure("30", "001", "1", source_desc="census"),
        *(figure("49", str(index), value) for index, value in enumerate(values)),
    ]


def _census_records() -> list[dict]:
    def make_size_class_record(
        county_ansi: str, size_class: str, value: str, **overrides
    ) -> dict:
        return figure(
            "30",
            county_ansi,
            value,
            domain_desc="HERD SIZE",
            domaincat_desc=size_class,
            **overrides,
        )

    district_level = {"agg_level_desc": "DISTRICT"}
    return [
        figure("30", "001", "5", load_time=datetime(2024, 2, 1)),
        *_county_totals(),
        figure("30", "009", "777", load_time=datetime(2023, 12, 31)),
        *[
            figure(
                "30",
                "001",
                "20,000",
                year="2017",
                row_id=9000,
                load_time=datetime(2019, 3, 1),
            )
        ]
        * 2,
        figure("30", "003", "0", year="2017"),
        figure("30", "", "1,500,000", **district_level),
        figure("30", "", "1", agg_level_desc="STATE"),
        figure("30", "001", "1", year="2012", domaincat_desc=None),
        make_size_class_record("", "SMALL", "9,000", **district_level),
        make_size_class_record("", "LARGE", "100", **district_level),
        make_size_class_record(
            "", "SMALL", "500", district_code="20", **district_level
        ),
        make_size_class_record("001", "SMALL", "(D)"),
        make_size_class_record("001", "MEDIUM", "(D)"),
        make_size_class_record("001", "LARGE", "30,000"),
        make_size_class_record("003", "SMALL", "(D)", district_code="20"),
        make_size_class_record("003", "MEDIUM", "(D)"),
        make_size_class_record("003", "LARGE", "(D)"),
        make_size_class_record("005", "LARGE", "(D)"),
        make_size_class_record("009", "SMALL", "(D)"),
        make_size_class_record("013", "SMALL", "(D)", district_code=None),
        make_size_class_record("021", "SMALL", "(D)", district_code="20"),
    ]


def _census_responses() -> list[dict]:
    valid_body = make_response(figure())["body"]
    malformed_bodies = [
        None,
        "",
        "<html>Closed</html>",
        valid_body[:-2],
        valid_body + " extra",
        f"[{valid_body}]",
        "null",
        "{'data': []}",
    ]
    empty_bodies = [
        "{}",
        '{"data": null}',
        '{"data": []}',
        '{"data": "none"}',
        '{"data": {"Value": "1"}}',
    ]
    return [
        make_response(*_county_totals()),
        make_response(figure(value="7"), figure(value="8"), figure(value="8")),
        make_response(figure(value="9"), fetched_at=datetime(2024, 3, 1)),
        make_response(figure(value="10"), http_status=503),
        make_response(
            body=json.dumps({"note": [1, {}], **json.loads(valid_body)}, indent=1),
            fetched_at=datetime(2024, 1, 1),
        ),
        make_response(body='{"data": [{}, null]}'),
        *(make_response(body=body) for body in malformed_bodies + empty_bodies),
    ]


def _counties() -> list[dict]:
    hole = box(-110.75, 45.25, -110.25, 45.75)
    return [
        county("30001", [box(-112, 45, -111, 46)]),
        county("30003", [box(-111, 45, -110, 46)[::-1], hole]),
        county("30005", [hole[:2] + hole[1:]], [box(-104, 41, -103.5, 41.25)]),
        county("30007", [box(-110, 46, -109, 47.5)], statefp=None),
        county("30009", [box(-109, 45, -108, 46)]),
        county("30011", [box(-108, 45, -105, 46)]),
        county("30013", [box(-108, 45, -105, 46)]),
        county("30015", [ring((-112, 45), (-112, 46), (-112, 46))]),
        county("30017"),
        county("49008", geometry=None),
        county("49009", [box(-113, 37, -112, 38.5)]),
        county("16001", [box(-112, 44, -111, 45)]),
        county("01001", [ring((-87, 32), (-86, 32), (-87, 33))]),
        county("02013", [box(-160, 55, -159, 56)]),
    ]


def _features() -> list[dict]:
    shifted_feature = feature(
        "30001", [box(-111.5, 45, -110.5, 45.25)], feature_id=9000
    )
    point_json = '{"properties": {"GEOID": "30001"}, "geometry": {"type": "Point", "coordinates": [1, 2]}}'
    null_geometry_json = '{"properties": {"GEOID": "30001"}, "geometry": null}'
    indented_json = json.dumps(
        {"id": 1, **json.loads(feature("30011", [box(-107, 45, -106, 46)])["feature"])},
        indent=1,
    )
    return [
        feature("30001", [box(-112, 45, -111, 46)], statefp="99"),
        shifted_feature,
        shifted_feature,
        feature(
            "30003",
            [box(-110.625, 45.375, -110.375, 45.625)],
            issued_at=datetime(2024, 1, 1),
        ),
        feature("30003", [box(0, 0, 1, 1)], [box(2, 0, 3, 1)], statefp="30"),
        feature("77001", [ring((1, 1), (2, 2), (2, 2))]),
        feature("77003"),
        feature(None, [box(0, 0, 1, 1)]),
        *(
            feature(None, feature=text)
            for text in (
                None,
                "",
                shifted_feature["feature"][:-1],
                point_json,
                null_geometry_json,
                indented_json,
            )
        ),
    ]


def _regions() -> list[dict]:
    def square(x: int, y: int, side: int) -> list:
        west = 4_600_000 + x * 1000
        south = 2_000_000 + y * 1000
        return box(west, south, west + side * 1000, south + side * 1000)

    names = [' Lac "Écho", north ', "Back\\slash\\", "", None, "Two\nlines", "#1"]
    geometries = [
        [[square(0, 0, 200)]],
        [[square(0, 0, 40), square(5, 5, 30)[::-1]], [square(50, 0, 1)]],
        [[ring(*square(0, 0, 5)[:2], square(0, 0, 5)[1])]],
        [],
        None,
        [[square(9, 9, 9)[::-1]]],
    ]
    return [
        *(
            {
                "caruid": f"48{n}",
                "pruid": "48",
                "carename": names[n],
                "geometry": geometries[n],
            }
            for n in range(6)
        ),
        {
            "caruid": "470",
            "pruid": "47",
            "carename": "Elsewhere",
            "geometry": [[square(500, -200, 10)]],
        },
        {
            "caruid": "000",
            "pruid": None,
            "carename": "Nowhere",
            "geometry": [[square(0, 0, 10)]],
        },
    ]
