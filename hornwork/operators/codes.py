"""Hash-based integer encoding of entity names, for steps that only compare entities.

Scoring many rules shuffles each entity repeatedly, and an integer is much smaller than a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ
from hornwork.operators.encoding import translate
from hornwork.operators.facts import drop_incomplete_triples, entities, store_sorted
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table, measure_table, store

# Short hashes compress well. Their width grows with the name count to cap collisions at about 2**15.
_MIN_BITS, _MAX_BITS, _COLLISION_BITS = 24, 48, 16


@dataclass(frozen=True)
class EntityCodes:
    """A deterministic mapping from entity names to unique integer codes.

    A code is a short hash of the name, which avoids a shuffle join against a dictionary table. The
    few names that collide with a name that sorts earlier are stored in ``exceptions`` and assigned
    codes above the hash range.
    """

    names: Table
    n_bits: int
    exceptions: Table

    @classmethod
    def of(cls, *dfs: DataFrame) -> EntityCodes:
        """Build codes for the subjects and objects of all the given DataFrames."""
        endpoints = dfs[0].select(SUBJ, OBJ)
        for df in dfs[1:]:
            endpoints = endpoints.union(df.select(SUBJ, OBJ))
        return cls.of_names(store(entities(endpoints).dropna()))

    @classmethod
    def of_names(cls, names: Table) -> EntityCodes:
        """Build codes from a table of distinct names in the ``entity`` column."""
        n_bits = min(
            max(2 * names.n_rows.bit_length() - _COLLISION_BITS, _MIN_BITS), _MAX_BITS
        )
        hashed = names.df.withColumn("hash", _hash(F.col("entity"), n_bits))
        collisions = store(
            hashed.groupBy("hash").count().where("`count` > 1").select("hash")
        )
        collision_rank = (
            F.row_number()
            .over(Window.partitionBy("hash").orderBy("entity"))
            .cast("long")
            - 1
        )
        code = (F.col("hash") + F.shiftleft(collision_rank, n_bits)).alias("code")
        colliding_names = balanced_join(hashed, collisions, "hash", "left_semi").select(
            "entity", code
        )
        exceptions = colliding_names.where(F.col("code") >= 2**n_bits)
        return cls(
            names,
            n_bits,
            store(exceptions) if collisions.n_rows else Table(exceptions, 0, 0),
        )

    def encode(self, df: DataFrame, columns: Sequence[str] = (SUBJ, OBJ)) -> DataFrame:
        """Replace the values in ``columns`` with their codes. Each must be null or in ``names``."""
        if self.exceptions.n_rows:
            return translate(
                df, columns, self.exceptions, lambda name: _hash(name, self.n_bits)
            )
        return df.withColumns(
            {name: _hash(F.col(name), self.n_bits) for name in columns}
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the codes in ``subj`` and ``obj`` with their names."""
        lookup_df = self.encode(
            self.names.df.selectExpr("entity AS code", "entity"), ["code"]
        )
        return translate(df, [SUBJ, OBJ], self.names.derive(lookup_df, growth=2))


def with_entity_ids(df: DataFrame) -> DataFrame:
    """Return deduplicated facts with integer-encoded entities, for jobs that only need counts."""
    triples = drop_incomplete_triples(df)
    return EntityCodes.of(triples).encode(triples).distinct()


def should_encode_entities(facts: DataFrame, size: Table | None = None) -> bool:
    """Return whether the facts have string entities and are too large to broadcast.

    Their size is measured unless ``size`` is provided.
    """
    return (
        dict(facts.dtypes)[SUBJ] == "string"
        and not (size or measure_table(facts)).is_small
    )


def compact_facts(facts: DataFrame, size: Table | None = None) -> DataFrame:
    """Encode and materialize the facts if worthwhile, for steps that do not output entities."""
    return (
        store_sorted(EntityCodes.of(facts).encode(facts))
        if should_encode_entities(facts, size)
        else facts
    )


def _hash(name: Column, n_bits: int) -> Column:
    return F.when(name.isNotNull(), F.shiftrightunsigned(F.xxhash64(name), 64 - n_bits))
