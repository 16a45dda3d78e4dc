"""Generate small random input tables that respect the declared keys but are otherwise full of edge cases.

Values are drawn from short lists so that ties, duplicates and boundary values are common. All
data is synthetic, including the log lines and the malformed text.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from caseflow.sources.schemas import BUSINESS_KEY, SCHEMAS
from tests.support import make_arrow_table

TODAY = datetime(2025, 6, 30)
SENTINEL_DATE = datetime(1900, 1, 1)
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

ENTITY_IDS = [*[1] * 12, *range(2, 26), 99, None]
CODES = [
    *[21011000] * 4,
    21165899,
    22011000,
    26133700,
    26133799,
    35165899,
    21171000,
    21015900,
    0,
    -5,
    123456789,
    None,
]
ORGS = [*["CF"] * 5, "CP", "CP", "AD", "SI", "cf", " ", "a/b=c%", "Ω", "007", "", None]
STATUSES = [*["O"] * 5, "C", "T", "R", "E", "X", "0", "o", "", None]
DATES = [
    SENTINEL_DATE,
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 9, 30),
    datetime(2024, 5, 30),
    TODAY,
    None,
]
VALUES_BY_TYPE = {
    "string": [
        *(
            None,
            "",
            " ",
            "0",
            "N",
            "X",
            "E3",
            "APO",
            " 12 ",
            "1234567890",
            "١",
            "null",
            "\\N",
            "#x",
        ),
        *(' a, "b" \\', "two\nlines\r\nhere\r", "\ttab\x00", "é😀" * 20),
    ],
    "bigint": [
        None,
        0,
        -1,
        501,
        99999,
        100000,
        999999999,
        10**9,
        10**12 - 1,
        10**12,
        2**62 + 1,
    ],
    "int": [None, 0, -1, 7, 1234, 2**31 - 1],
    "decimal(15,2)": [
        None,
        *map(
            Decimal,
            ("0", "0.50", "-0.50", "2.50", "9999.99", "10000", "9999999999999.99"),
        ),
    ],
    "timestamp_ntz": [*DATES, DST_GAP_TIMESTAMP, datetime.min, datetime.max],
}


def _rows(rng: Random, table: str, count: int, **choices: list) -> list[dict]:
    pools = {
        field.name: choices.get(field.name)
        or VALUES_BY_TYPE[field.dataType.simpleString()]
        for field in SCHEMAS[table]
    }
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _numbered(rows: list[dict], id_column: str) -> list[dict]:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, start=1)]


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_case_tables(rng: Random) -> dict[str, list[dict]]:
    business_key = {
        "tin": [1, 1, 2, 3, None],
        "tinfs": [1, 1, 1, None],
        "tintt": [0, 0, 0, 1],
    }
    large_amounts = [Decimal(10000), Decimal(20000), Decimal("9999.99"), None]
    codes = {
        "casecode": ["201", "301", "601", "101", None],
        "predcd": ["A", "B", "C", "X", "a", " ", "", None],
    }
    entities = _rows(
        rng,
        "ent",
        28,
        **business_key,
        **codes,
        totassd=large_amounts,
        assncff=DATES[-2:],
    )
    entities = _numbered(entities, "tinsid")
    replica = _rows(rng, "ent_replica", 4)
    for entity, noise in zip(entities[3:], _rows(rng, "ent_replica", len(entities))):
        changed_columns = rng.sample(
            [name for name in noise if name not in BUSINESS_KEY],
            rng.choice([0, 1, 1, 3]),
        )
        replica.append(
            {
                name: noise[name] if name in changed_columns else entity[name]
                for name in noise
            }
        )

    cutoffs = (TODAY - timedelta(days=days) for days in (-3, 0, 30, 90, 365, 730))
    activity_dates = [
        None,
        *(
            cutoff + timedelta(hours=hours)
            for cutoff in cutoffs
            for hours in (-1, 0, 12)
        ),
    ]
    natural_key = {
        "roid": CODES,
        "aroid": CODES[2:5] + CODES[-2:],
        "mft": [0, 1, 1, None],
        "period": DATES[-3:],
    }
    activities = _rows(
        rng,
        "entact",
        500,
        actsid=ENTITY_IDS,
        **natural_key,
        actdt=activity_dates,
        extrdt=DATES,
    )
    trail = _rows(
        rng,
        "trantrail",
        400,
        tinsid=[entity_id for entity_id in ENTITY_IDS if entity_id != 5],
        roid=CODES,
        org=ORGS,
        status=STATUSES,
        segind=["A", "C", "I", "B", "a", None],
        proid=[0, CODES[0], None],
        **dict.fromkeys(("extrdt", "assnro", "assnfld", "closedt"), DATES),
    )
    modules = _rows(
        rng,
        "entmod",
        200,
        emodsid=ENTITY_IDS,
        roid=CODES,
        status=STATUSES,
        mft=[1, 9, 2, None],
        assndt=DATES,
    )
    period_ends = [
        datetime(2024, 3, 31),
        datetime(2024, 3, 31, 23),
        datetime(2024, 4, 1),
        None,
    ]
    balances = _rows(
        rng,
        "dialmod",
        150,
        modsid=ENTITY_IDS,
        mft=[1, 1, 2, None],
        rectype=[5, 5, 0, None],
        dtper=period_ends,
    )
    lookup_key = {
        **business_key,
        "fn": [
            "statind",
            "ind_941",
            "intlqpick",
            "assnqpick",
            "getassnque",
            *["assnpickdt"] * 4,
        ],
        "tinsid": ENTITY_IDS,
        "status": ["O", "P", "C", "", None],
        "proid": [0, CODES[0]],
        "roid": [0, CODES[0], None],
        "assncff": DATES[-2:],
        "assnro": DATES,
    }
    lookups = _rows(
        rng,
        "rule_lookups",
        500,
        **lookup_key,
        num_value=[None, -1, 0, 0, 3, 7, 8, CODES[0]],
    )
    return {
        "ent": entities,
        "ent_replica": _with_duplicates(rng, replica),
        "entact": _with_duplicates(rng, activities),
        "trantrail": _numbered(_with_duplicates(rng, trail), "row_id"),
        "entmod": _with_duplicates(rng, modules),
        "dialmod": _with_duplicates(rng, balances),
        "rule_lookups": _deduplicate(lookups, *lookup_key),
    }


def _generate_extract_lines(rng: Random) -> list[dict]:
    numbers = [
        *["1", " 2 ", "007"] * 5,
        "",
        "-1",
        "1.0",
        "9" * 18,
        "9" * 19,
        "٣",
        "3\t",
        "4\n",
        "TINSID",
        "tinsid",
    ]
    dates = [
        *["06/30/2025", "1/1/2024", " 02/29/2024", ""] * 12,
        "01/01/0001",
        "10/10/1582",
        "12/31/9999",
    ]
    dates += [
        "02/29/2023",
        "13/01/2024",
        "0/1/2024",
        "01/01/0000",
        "1/1/24",
        "2024-01-01",
        "1/1/2024\n",
        "1/1/2024 x",
    ]
    lines = ["", ",,,,,,,", " TINSID ,ROID"]
    for _ in range(300):
        fields = [
            *rng.choices(numbers, k=2),
            rng.choice("Oc "),
            *rng.choices(dates, k=4),
        ]
        fields += rng.choices(
            ["CF", "CP", "cf", ""], k=rng.choice([1, 1, 1, 1, 1, 0, 2])
        )
        lines.append(",".join(fields))
    rows = [
        {"file_name": rng.choice(["a.csv", "b c.csv", ""]), "line": line}
        for line in lines
    ]
    return _numbered(
        _with_duplicates(rng, [*rows, {"file_name": "headers.csv", "line": "TINSID"}]),
        "line_id",
    )


def _generate_role_tables(rng: Random) -> dict[str, list[dict]]:
    users = [
        "u1",
        "u1",
        "u1 ",
        " u1",
        "U1",
        "u2",
        "u3",
        "u4",
        "u5",
        "é",
        "u2\t",
        "88888",
        " 99999",
        "",
        " ",
    ]
    codes = [
        *range(85906200, 85906206),
        85916200,
        85916201,
        859062,
        859062001,
        -85906200,
        21011000,
        26133700,
    ]
    flags = {
        "elevel": [-2, -2, -1, 0, 2, 3, 8, 9, None],
        "eactive": ["A", "A", "Y", "a", "é", "", None],
        "primary_roid": ["Y", "Y", "N", "Y ", None],
    }
    roles = _rows(rng, "entemp", 110, seid=users, roid=codes, **flags)
    roles += _rows(
        rng,
        "entemp",
        400,
        seid=["many", "many "],
        roid=list(range(22011001, 22011200)),
        **flags,
    )
    change_codes = [*codes[:6], *codes, None]
    changes = _rows(
        rng,
        "role_changes",
        400,
        seid=[*users, "nobody", None],
        old_roid=change_codes,
        new_roid=change_codes,
    )
    return {
        "entemp": _deduplicate(roles, "seid", "roid"),
        "role_changes": _numbered(changes, "change_id"),
    }


def _generate_log_events(rng: Random) -> list[dict]:
    messages = [
        *["INFO dailyLogger - Clean File a", "dailyLogger - FINISHED LOADING ON a"] * 3,
        *(
            "clean FILE",
            "finished loading on",
            "dailyLogger-Clean File, FINISHED LOADING ON b",
            "FİNİSHED LOADİNG ON",
        ),
        *[
            "dailyLogger - ERROR 12 of 345 ",
            "dailyLogger\t-terror\r\ndailyLogger - Error 6",
        ]
        * 2,
        *(
            "dailyLogger - read 7",
            "ERROR dailyLogger - fine",
            "dailylogger - error",
            "other - error",
        ),
        *("dailyLogger - ", "dailyLogger -", "dailyLogger", "", " - ", "- error next"),
    ]
    events = _rows(
        rng,
        "batch_logs",
        900,
        ts=[
            TODAY + timedelta(minutes=10 * step)
            for step in [*range(-150, -138), *range(-18, 24)]
        ],
        index_name=[*["kube_test"] * 12, "KUBE_test", "\N{KELVIN SIGN}ube_test"],
        cluster_name=[*["north"] * 20, "north\n", None],
        namespace=["cases"],
        container_name=[*["loader"] * 20, "loader "],
        pod=[
            *["loader-daily-1"] * 9,
            *["Loader-Daily-2"] * 3,
            "loader-daily",
            "É-x",
            "solo",
            "",
            None,
        ],
        raw=messages,
    )
    delays = [
        timedelta(seconds=seconds)
        for seconds in (0, 1, 1, 1, -30, 1800, 3600, 3601, 20000)
    ]
    indexed_events = [
        {**event, "indexed_at": event["ts"] + rng.choice(delays)} for event in events
    ]
    return _with_duplicates(rng, _numbered(indexed_events, "seq"))


def _generate_sessions(rng: Random) -> list[dict]:
    sessions = _rows(
        rng,
        "session_snaps",
        900,
        inst_id=[1, 1, 2],
        snap_time=[
            TODAY + timedelta(seconds=seconds)
            for seconds in (0, 299.5, 300, 1200, 7200)
        ],
        sid=list(range(90)),
        serial=[1, 1, 2],
        sql_id=[*["a"] * 9, "A", "b", "", None],
        machine=["loader-daily-1", "Loader-Daily-2", "solo", "", None],
        username=["app", "", None],
        program=["client"],
        wait_class=["Idle", "idle", None],
        logon_time=[
            None,
            *(
                TODAY - timedelta(seconds=seconds)
                for seconds in (0, 30, 60, 60, 60.000001, 90, 121)
            ),
        ],
        blocking_session=[*[None] * 12, *range(95)],
    )
    return _with_duplicates(rng, _deduplicate(sessions, "inst_id", "snap_time", "sid"))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Generate all input tables and write them with their rows in random order."""
    rng = Random(seed)
    tables = {**_generate_case_tables(rng), **_generate_role_tables(rng)}
    tables.update(
        trail_extract=_generate_extract_lines(rng),
        batch_logs=_generate_log_events(rng),
        session_snaps=_generate_sessions(rng),
    )
    write_tables(
        folder, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
