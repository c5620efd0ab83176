"""Row-level datasets over the star schema, usable as DataFrames and as SQL views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from wardlight.functions.quoting import quote_identifier, literal
from wardlight.operators.joins import estimate_size_bytes, has_row_index, is_small
from wardlight.plans.roles import join_roles, resolve_roles
from wardlight.schema import FACT_ENCOUNTERS
from wardlight.sources.tables import Tables


def create(
    tables: Tables,
    object_type: str,
    name: str,
    definition: str,
    target_schema: str | None = None,
) -> str:
    """Create or replace a ``VIEW`` or ``FUNCTION`` over ``tables``, and return its SQL name.

    For catalog tables, the object is persisted in their schema, or in ``target_schema`` if given. For tables
    backed by directories or DataFrames, it is temporary and scoped to the session.
    """
    if target_schema and not tables.schema:
        raise ValueError(
            f"{name} can only be stored in a schema if its tables are in the catalog"
        )
    modifier, sql_name = (
        ("", quote_identifier(target_schema or tables.schema, name))
        if tables.schema
        else ("TEMPORARY", name)
    )
    tables.spark.sql(
        f"CREATE OR REPLACE {modifier} {object_type} {sql_name} {definition}"
    )
    return sql_name


@dataclass(frozen=True)
class Dataset:
    """Encounters inner-joined to the dimensions in ``roles``, projected to the SQL expressions in ``columns``."""

    name: str
    comment: str
    roles: Sequence[str]
    columns: Sequence[str]

    def rows(self, tables: Tables, filters: Sequence[Column | str] = ()) -> DataFrame:
        """Return the dataset as a DataFrame, restricted to the encounters that match all ``filters``."""
        encounters_df = tables.fact
        for condition in filters:
            encounters_df = encounters_df.filter(condition)
        return (
            join_roles(tables, encounters_df, self.roles)
            if self.roles
            else encounters_df
        ).selectExpr(*self.columns)

    def create_view(self, tables: Tables) -> str:
        """Create or replace a view with this dataset's name and comment, and return its SQL name."""
        query = f"SELECT * FROM {self.relation(tables, self.name)}"
        return create(
            tables, "VIEW", self.name, f"COMMENT {literal(self.comment)} AS {query}"
        )

    def relation(
        self, tables: Tables, object_name: str, *, smallest_first: bool = False
    ) -> str:
        """Return the dataset as a relation for the ``FROM`` clause of the view or function ``object_name``.

        ``smallest_first`` orders the joins of a persisted query by dimension size, for queries that select no
        dimension attributes: the join keys of small dimensions can then be pruned before the shuffle for a large one.
        """
        if tables.schema:
            return f"({self._stored_query(tables, smallest_first)})"
        self.rows(tables).createOrReplaceTempView(f"_{object_name}_rows")
        return f"_{object_name}_rows"

    def _stored_query(self, tables: Tables, smallest_first: bool) -> str:
        """Build the dataset's SQL query over a catalog schema.

        Join hints are omitted because the tables will grow. Joins to large dimensions are salted for the current
        hot keys; if others become hot, the result stays correct and adaptive query execution splits the skewed join.
        """
        spread_by = (
            "_metadata.row_index" if has_row_index(tables.fact) else FACT_ENCOUNTERS.key
        )
        fact_exprs = ["*"]
        joins = []
        roles = list(resolve_roles(self.roles).items())
        if smallest_first:
            roles.sort(
                key=lambda item: (
                    item[1].via is not None,
                    estimate_size_bytes(item[1].rows(tables)),
                )
            )
        for name, role in roles:
            table_name = tables.sql_name(role.table.name)
            join_keys = [role.column]
            dim_query = f"SELECT {', '.join(role.select_list)} FROM {table_name} WHERE {role.where or 'true'}"
            needs_shuffle = role.via is None and not is_small(role.rows(tables))
            if needs_shuffle and (salt := tables.fact_salt(role.column)):
                join_keys.append(f"_{name}_slice")
                fact_exprs.append(f"{salt.one_slice(spread_by)} AS _{name}_slice")
                dim_query = f"SELECT *, {salt.every_slice()} AS _{name}_slice FROM ({dim_query})"
            joins.append(
                f"JOIN ({dim_query}) AS {quote_identifier(name)} USING ({', '.join(join_keys)})"
            )
        fact_query = f"SELECT {', '.join(fact_exprs)} FROM {tables.sql_name(FACT_ENCOUNTERS.name)}"
        return "\n".join(
            [f"SELECT {', '.join(self.columns)} FROM ({fact_query})", *joins]
        )


ENCOUNTERS = Dataset(
    "encounters", "Every encounter, as stored.", roles=(), columns=("*",)
)
