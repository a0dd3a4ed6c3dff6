"""Readers for the survey tables stored as Parquet.

Every reader checks the stored schema against the declared one (names and
types, in any order) and fails before any data is read if they differ, so a
job never runs on silently inferred or drifted columns. Column pruning and
filter pushdown stay with the Parquet scan because the readers only select.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def _check(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``declared`` as the schema, failing on a mismatch."""
    _check(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "survey_answers"), schemas.ANSWERS)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "survey_questions"), schemas.QUESTIONS)


def read_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "token_vocab"), schemas.VOCAB)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "batch_scores"), schemas.SCORES)
