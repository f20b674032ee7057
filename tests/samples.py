"""Small synthetic graphs and rule sets for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hornwork.operators.rules import with_confidence
from hornwork.sources.dataset import SCHEMAS
from tests.brute_force import Rule, Triple

FAMILY_FACTS = """\
marriedTo ann bob
marriedTo bob ann
marriedTo eve fay
hasChild ann cid
hasChild ann dee
hasChild bob cid
hasChild bob dee
hasChild eve gus
hasParent cid bob
siblingOf cid dee
knows ann bob
knows cid dee
livesIn ann rome
livesIn bob rome
livesIn cid rome
livesIn dee oslo
likes gus ann
""".splitlines()

# `worksAt` has no facts, and `likes` is missing from the schema.
FAMILY_SCHEMA = "marriedTo hasChild hasParent siblingOf knows livesIn worksAt".split()

FAMILY_RULES = {
    1: [
        "knows marriedTo",
        "knows siblingOf",
        "livesIn worksAt",
        "marriedTo siblingOf",
        "knows marriedTo",
    ],
    2: ["marriedTo marriedTo", "hasParent hasChild"],
    3: ["siblingOf hasChild hasChild", "livesIn hasChild livesIn"],
    4: [
        "hasChild marriedTo hasChild",
        "livesIn marriedTo livesIn",
        "knows livesIn knows",
    ],
    5: ["hasParent hasChild marriedTo"],
    6: ["marriedTo hasChild hasChild", "knows livesIn livesIn"],
}

# Names that differ only in case or Unicode normalization form, or contain delimiters and quotes.
EDGE_CASE_NAMES = ["Zoë", "Zoë", "zoë", "a,1)", '"x\\y', "a b", "\U0001d4b3", "～"]
PREDICATES = ["p", "q", "r", "P"]
START = datetime(2025, 3, 3, 22, tzinfo=UTC)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(2)


def make_facts_df(spark: SparkSession, triples: Iterable[tuple]) -> DataFrame:
    return make_df(spark, triples, SCHEMAS["facts"])


def make_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return with_confidence(make_df(spark, rules, SCHEMAS["rule_book"])).drop(
        "support", "n_predictions"
    )


def add_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to a table so that streams never read a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), data_dir / file_name)
    (data_dir / file_name).rename(table_dir / file_name)


def family_facts() -> set[Triple]:
    return {tuple(line.split()) for line in FAMILY_FACTS}


def family_rules() -> list[Rule]:
    return [
        Rule(rule_type * 100_000_000 + line_no, rule_type, *line.split())
        for rule_type, lines in FAMILY_RULES.items()
        for line_no, line in enumerate(lines, 1)
    ]


def random_facts(seed: int, size: int = 120, n_entities: int = 24) -> set[Triple]:
    """Generate a graph with self-loops, edge-case names and a third of all endpoints on `hub`."""
    rng = random.Random(seed)
    names = [
        *EDGE_CASE_NAMES,
        *[f"e{n}" for n in range(n_entities - len(EDGE_CASE_NAMES))],
    ]

    def random_entity() -> str:
        return "hub" if rng.random() < 1 / 3 else rng.choice(names)

    return {
        (rng.choice(PREDICATES), random_entity(), random_entity()) for _ in range(size)
    }


def random_rules(seed: int, size: int = 18) -> list[Rule]:
    """Generate rules of all types with tied confidences, one duplicate and two that never fire."""
    rng = random.Random(seed)
    rules = []
    for i in range(size):
        rule_type = i % 6 + 1
        head, body1, body2 = rng.choices(PREDICATES, k=3)
        body2 = body2 if rule_type > 2 else None
        support = rng.choice([0, 5, 8, 9, 10])
        rules.append(Rule(100 - i, rule_type, head, body1, body2, support))
    unmatchable_rules = [
        Rule(1, 4, "p", "q", None, 9),
        Rule(2, 3, "p", "q", "unused", 9),
    ]
    return [*rules, rules[-1]._replace(rule_id=200), *unmatchable_rules]


def random_changes(seed: int, facts: set[Triple], size: int = 60) -> list[tuple]:
    """Generate unordered changes with duplicates, timestamp ties, late and invalid rows."""
    rng = random.Random(seed)
    triples = rng.sample(sorted(facts), size // 4) + sorted(
        random_facts(seed + 1, size // 2, 30)
    )
    changes = []
    for change_id in range(size):
        changed_at = START + timedelta(minutes=30 * rng.randrange(10))
        received_at = changed_at + timedelta(hours=rng.choice([0, 1, 50]))
        op = rng.choice(["add", "add", "remove"])
        changes.append((change_id, op, *rng.choice(triples), changed_at, received_at))
    changes += rng.sample(changes, size // 6)
    changes += [
        (size, "ADD", "p", "hub", "e1", START, START),
        (size + 1, "add", "p", None, "e1", START, START),
        (size + 2, "remove", *triples[0], None, START),
    ]
    rng.shuffle(changes)
    return changes
