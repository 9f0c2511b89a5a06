"""Small input tables covering the data quality issues the jobs must handle. All data, including bodies, is synthetic.

The tables are skewed, with one hot entity holding about a third of the rows. They include values on band boundaries
and rounding ties, duplicate timestamps, and codes that differ only in case, whitespace or accents.
"""

import json
import math
import random
from datetime import timedelta

from macropanel.panel import CREDIT, DEBT, FX_RATE, GROWTH, INFLATION, MEASURES
from tests.support import CATALOG, NEW_YEAR

HOT = "HOT"
ENTITIES = [
    HOT,
    "007",
    "7",
    "",
    " ",
    "a",
    "A",
    "a ",
    "Ærø",
    "\uff5e",
    "\U0001f30d",
    "x/y=z",
    "it's",
    "null",
]
ENTITIES += [f"E{i:02}" for i in range(50)]
EDGE_CASE_INDICATORS = ["Inflation_Pct", "trade_pct_gdp ", "", "other"]
EDGE_CASE_CODES = ["c.1", "C.1 ", "007", "", "a/b=c%20+d", "Ünï", "PRC.FOOD.YOY"]

BOUNDARY_VALUES = {
    INFLATION: [5, 5.004, 5.005, 10, 20, 20.005, 20.01, 1.015, 0.545, -0.001, 35.5],
    GROWTH: [-20, 30, 30.004, 0.125, 2.975, 3, 3],
    FX_RATE: [1, 1.05, 1.15, 2, 2.1, 0.01, 1234.565],
    CREDIT: [15, 20, 20.004],
    DEBT: [59.995, 60, 89.996, 90, 90.01, 120],
}
OUT_OF_RANGE = {
    INFLATION: [-5, -4.996],
    GROWTH: [30.01, -20.006],
    FX_RATE: [0, -1, 0.004],
}

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[{},[]]"',
    "<html>\n<p>closed</p>\r\n</html>",
    '{"0":{},"1":[]}',
    '[{"pages":2},[{"date":"2001","value":1}',
    '[{"pages":2},[{"date":"2001","value":1}]] trailing',
    '[{},[{"date":"2001","value":1}]]]',
    '[{},[{"date":"2001","value":1}]],[]',
    "[{},[{'date':'2001','value':1}]]",
]
EDGE_CASE_BODIES = [
    "[]",
    "[{}]",
    "[{},null]",
    "[null,[]]",
    '[{"pages":"3","total":null},"[]"]',
    '[{"pages":2},{"date":"2001","value":1}]',
    '\n\t [ {"total": 5, "pages": 1} , [7, null, [], "x", {"value": 1.5e1, "date": "2003"}], "more" ]\r\n',
    '[{},[{"date":"2001","value":"1.5"}]]',
    '[{},[{"date":"2001","value":true}]]',
    '[{},[{"date":"2001","value":{"value":1}}]]',
    '[{"pages":3},[{"date":"2001\\n","value":1}]]',
    '[{},[{"date":"٢٠٠١","value":1}]]',
    '[{},[{"date":"+201","value":1}]]',
    '[{},[{"value":1}]]',
    '[{},[{"date":"bad"},{"Date":"2001","Value":1},{"date":"0202","value":-3}]]',
]


def generate_adversarial_tables(seed):
    chance = random.Random(seed)
    builders = {
        "entities": _generate_entities,
        "api_responses": _generate_responses,
        "observations": _generate_observations,
        "annual_panel": _generate_panel,
        "fallback_series": _generate_fallback,
        "debt_lookup": _generate_debt_lookup,
        "indicator_revisions": _generate_revisions,
    }
    tables = {name: list(build(chance)) for name, build in builders.items()}
    for rows in tables.values():
        chance.shuffle(rows)
    return tables


def _random_value(chance, indicator, missing=0.15, faulty=0.0):
    if chance.random() < missing:
        return chance.choice([None, math.nan])
    if indicator in OUT_OF_RANGE and chance.random() < faulty:
        return float(chance.choice(OUT_OF_RANGE[indicator]))
    if indicator in BOUNDARY_VALUES and chance.random() < 0.5:
        return float(chance.choice(BOUNDARY_VALUES[indicator]))
    return round(chance.uniform(1, 28), 3)


def _random_years(chance):
    return sorted(
        chance.sample(
            [202, *range(1998, 2026)], chance.choice([1, 2, 3, 9, 20, 27, 29, 29])
        )
    )


def _random_timestamp(chance):
    """Sample from a small set of timestamps that includes exact quarter, day, session and delivery boundaries."""
    day = chance.choice([0, 90, 95, 177, 181, 270, 273, 357])
    return NEW_YEAR + timedelta(
        days=day,
        minutes=30 * chance.randrange(-1, 5),
        seconds=chance.choice([0, 0, 0, 1, -1]),
    )


def _generate_entities(chance):
    registered = ENTITIES[:-4]
    parents = dict(zip(registered[1:25], registered))
    parents |= {
        "E20": "E21",
        "E21": "E22",
        "E22": "E20",
        "E23": "E22",
        "E24": "E23",
        "E25": "E25",
        "E26": "nowhere",
    }
    for entity in [*registered, "unused"]:
        parent = (
            None
            if entity == HOT
            else parents.get(entity, chance.choice([None, HOT, HOT, "E24", "E25"]))
        )
        region = chance.choice(["north"] * 12 + ["North", "all", "unknown", None])
        income = chance.choice(["low"] * 12 + ["high", "all", None])
        yield entity, "name", region, income, chance.choice(
            [None, 0, -5, 10, 12345, 2**62]
        ), parent


def _generate_responses(chance):
    requests = []
    for entity in ENTITIES[:-8]:
        fault_rate = chance.choice([0, 0, 0, 0.1, 1])
        for code in [*CATALOG.codes, chance.choice(EDGE_CASE_CODES)]:
            pages = chance.choice([1, 1, 1, 3])
            n_fetches = 40 if entity == HOT else chance.choice([1, 2, 3])
            requests += [
                (entity, code, page, pages, fault_rate) for page in range(1, pages + 1)
            ] * n_fetches
    indicator_by_code = dict(CATALOG.entries)
    for response_id, (entity, code, page, pages, fault_rate) in enumerate(
        chance.sample(requests, len(requests) - 20)
    ):
        years = [year for year in _random_years(chance) if year % pages == page - 1]
        years += years[:1] * (chance.random() < 0.03)
        values = [
            _random_value(chance, indicator_by_code.get(code), missing=0, faulty=0.003)
            for _ in years
        ]
        records = [
            {
                "entity": {"value": "name"},
                "date": f"{year:04}",
                "value": chance.choice([value] * 9 + [None]),
            }
            for year, value in zip(years, values)
        ]
        body = json.dumps(
            [{"page": page, "pages": pages, "total": len(records)}, records]
        )
        status = chance.choice([200, 200, 399, None])
        error = None
        if chance.random() < fault_rate:
            status, error, body = chance.choice(
                [(400, None, body), (None, "timed out", None), (200, "", body)]
                + [
                    (200, None, payload)
                    for payload in MALFORMED_BODIES + EDGE_CASE_BODIES
                ]
            )
        fetched_at = _random_timestamp(chance)
        elapsed_ms = chance.choice([None, 5, 2**31 - 1])
        yield response_id, entity, code, page, fetched_at, status, elapsed_ms, body, error


def _generate_observations(chance):
    for entity in ENTITIES[:-2]:
        missing = chance.choice([0, 0.1, 0.1, 0.1, 0.5, 0.1, 0.1, 1])
        for indicator in [
            *chance.sample(MEASURES, chance.choice([5, 8, 8, 8])),
            chance.choice(EDGE_CASE_INDICATORS),
        ]:
            is_constant = chance.random() < 0.1
            for year in _random_years(chance):
                for _ in range(chance.choice([1] * 30 + [2, 3])):
                    value = (
                        0.1
                        if is_constant and missing < 1
                        else _random_value(chance, indicator, missing, faulty=0.003)
                    )
                    yield entity, year, indicator, value
    for _ in range(3000):
        yield HOT, 2010, "trade_pct_gdp", chance.choice(
            [80.0, round(chance.uniform(1, 900), 3)]
        )
    for i, entity in enumerate(ENTITIES[20:45]):
        for member in (entity, ENTITIES[21 + i]) if i % 9 else (entity,):
            yield from (
                (
                    member,
                    2018 + offset,
                    f"shared_{i}",
                    -0.0 if member == entity else 0.0,
                )
                for offset in range(6)
            )


def _generate_panel(chance):
    rows = []
    for entity in ENTITIES:
        years = _random_years(chance)
        years += (
            chance.choices(range(1999, 2012), k=500)
            if entity == HOT
            else years[:1] * (chance.random() < 0.1)
        )
        missing_rates = {
            name: chance.choice([0, 0.2, 0.2, 0.6] * 6 + [1]) for name in MEASURES
        }
        missing_rates |= {
            DEBT: chance.choice([0.2, 1]),
            CREDIT: 0.98 if entity == HOT else missing_rates[CREDIT],
        }
        rows += [
            (
                entity,
                year,
                *[
                    _random_value(chance, name, missing_rates[name], 0.003)
                    for name in MEASURES
                ],
            )
            for year in years
        ]
    return [
        (row_id - 100, *row)
        for row_id, row in enumerate(chance.sample(rows, len(rows)))
    ]


def _generate_fallback(chance):
    for entity in [*chance.sample(ENTITIES, 40), "only stand-by"]:
        for indicator in [*MEASURES, "other"]:
            for year in {2010, *_random_years(chance)}:
                yield entity, year, indicator, _random_value(
                    chance, indicator, missing=0.1 * (year != 2010)
                )
    yield "nothing usable", 2010, INFLATION, math.nan


def _generate_debt_lookup(chance):
    return [
        (entity, year, _random_value(chance, DEBT))
        for entity in [HOT, *ENTITIES[1::2]]
        for year in _random_years(chance)
    ]


def _generate_revisions(chance):
    for revision_id in range(2500):
        entity = HOT if chance.random() < 1 / 3 else chance.choice(ENTITIES)
        indicator = chance.choice(
            [INFLATION, GROWTH, DEBT] * 6 + [*MEASURES, *EDGE_CASE_INDICATORS]
        )
        year = chance.choice([2020] * 8 + [1999, 2000, 2015, 2023, 2024])
        published_at = _random_timestamp(chance)
        received_at = published_at + timedelta(
            seconds=chance.choice([0, 0, -60, 86400, 86401, 200 * 86400])
        )
        value = _random_value(chance, indicator, faulty=0.03)
        row = (
            revision_id,
            entity,
            indicator,
            year,
            value,
            published_at,
            received_at,
            "a\nb",
        )
        yield from [row] * chance.choice([1] * 9 + [3])
    for revision_id, indicator in enumerate((INFLATION, GROWTH, DEBT), -3):
        yield from [
            (revision_id, HOT, indicator, 2020, 95.0, NEW_YEAR, NEW_YEAR, None)
        ] * 200
