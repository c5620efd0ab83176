"""Star schema joins by dimension role, with join keys taken from the declared foreign keys.

A dimension can play several roles. For example, a facility can be where an encounter took place, where its
provider practises, or where its patient is registered.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from wardlight.operators.joins import (
    ROW_INDEX,
    estimate_size_bytes,
    is_small,
    lookup_join,
    with_row_index,
)
from wardlight.schema import FACT_ENCOUNTERS, Table
from wardlight.sources.tables import Tables


@dataclass(frozen=True)
class DimensionRole:
    """A role-playing dimension joined on the foreign key ``column``.

    The foreign key belongs to the fact table or, for an indirect role, to the table of the ``via`` role. An
    indirect role exposes only the columns in ``renames``. ``where`` filters the dimension's rows.
    """

    column: str
    via: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None

    @property
    def table(self) -> Table:
        child = ROLES[self.via].table if self.via else FACT_ENCOUNTERS
        return child.foreign_keys[self.column]

    @property
    def attributes(self) -> dict[str, str]:
        """The dimension's columns, keyed by their name after the join."""
        exposed_columns = self.renames if self.via else self.table.columns[1:]
        return {self.renames.get(column, column): column for column in exposed_columns}

    @property
    def select_list(self) -> list[str]:
        column_by_alias = {self.column: self.table.key, **self.attributes}
        return [f"{column} AS {alias}" for alias, column in column_by_alias.items()]

    def rows(self, tables: Tables) -> DataFrame:
        df = tables[self.table.name]
        return (df.filter(self.where) if self.where else df).selectExpr(
            *self.select_list
        )


# In join order: the filter first, then the dimensions that grow with the data, while the rows are still narrow.
ROLES = {
    "standard_visit_type": DimensionRole("visit_type_id", where="is_standard"),
    "patient": DimensionRole("patient_id", renames={"patient_sex": "registered_sex"}),
    "provider": DimensionRole("provider_id"),
    "facility": DimensionRole("facility_id"),
    "diagnosis": DimensionRole("primary_icd10_code"),
    "procedure": DimensionRole("primary_procedure_code"),
    "visit_type": DimensionRole("visit_type_id"),
    "pcp": DimensionRole(
        "assigned_pcp_id",
        "patient",
        {"provider_name": "pcp_name", "specialty": "pcp_specialty"},
    ),
    "home_facility": DimensionRole(
        "home_facility_id",
        "patient",
        {"facility_name": "home_facility_name", "region": "home_region"},
    ),
    "provider_facility": DimensionRole(
        "primary_facility_id",
        "provider",
        {"facility_name": "provider_facility_name", "region": "provider_region"},
    ),
}

ROLE_BY_ATTRIBUTE = {
    attribute: name
    for name, role in ROLES.items()
    if role.where is None
    for attribute in role.attributes
}
# These attributes have nearly the same cardinality as their dimension's key, so they barely coarsen the grain.
LABELS = {
    attribute
    for role in ROLES.values()
    for attribute, column in role.attributes.items()
    if any(
        table_field.name == column and table_field.labels_row
        for table_field in role.table.fields
    )
}


def resolve_roles(role_names: Iterable[str]) -> dict[str, DimensionRole]:
    """Return the named roles and the roles they depend on, in join order."""
    requested = set(role_names)
    if unknown := requested - ROLES.keys():
        raise ValueError(f"Unknown roles {sorted(unknown)}; choose from {list(ROLES)}")
    requested |= {ROLES[name].via for name in requested}
    return {name: role for name, role in ROLES.items() if name in requested}


def dimensions(tables: Tables, role_names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the dimension DataFrames for the given roles, keyed by join key and in join order.

    Indirect roles are pre-joined to their parent dimension when it is large, to avoid shuffling encounters again.
    """
    dimensions_by_key: dict[str, DataFrame] = {}
    for role in resolve_roles(role_names).values():
        parent_key = ROLES[role.via].column if role.via else None
        if parent_key and not is_small(dimensions_by_key[parent_key]):
            parent_df = ROLES[role.via].rows(tables)
            dimensions_by_key[parent_key] = lookup_join(
                dimensions_by_key[parent_key],
                role.rows(tables),
                role.column,
                keys_from=parent_df,
                spread_by=parent_key,
            )
        else:
            dimensions_by_key.setdefault(role.column, role.rows(tables))
    return dimensions_by_key


def join_roles(
    tables: Tables, encounters: DataFrame, role_names: Iterable[str]
) -> DataFrame:
    """Join the attributes of the named roles to fact rows, dropping rows with a null or unmatched foreign key."""
    df = with_row_index(encounters)
    for key, dimension_df in dimensions(tables, role_names).items():
        if key in encounters.columns:
            df = lookup_join(
                df,
                dimension_df,
                key,
                keys_from=encounters,
                salt_from=partial(tables.fact_salt, key),
            )
        else:
            df = lookup_join(df, dimension_df, key)
    return df.drop(ROW_INDEX)


def with_unknown_keys(
    tables: Tables, df: DataFrame, table: Table, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``unknown_keys``, listing the foreign key columns of ``table`` that have no matching dimension row.

    Columns are listed in declared order. Null keys are not reported. See ``lookup_join`` for ``keys_from``.
    """
    dimension_keys = {
        column: tables[parent.name].selectExpr(
            f"{parent.key} AS {column}", "true AS _known"
        )
        for column, parent in table.foreign_keys.items()
    }
    flagged_df = with_row_index(df)
    key_source_df = df if keys_from is None else keys_from
    # Join small dimensions first, so that later shuffles carry their check results instead of their keys.
    for column in sorted(
        dimension_keys, key=lambda column: estimate_size_bytes(dimension_keys[column])
    ):
        flag_expr = f"IF({column} IS NOT NULL AND _known IS NULL, '{column}', NULL) AS _unknown_{column}"
        salt_from = (
            partial(tables.fact_salt, column) if table is FACT_ENCOUNTERS else None
        )
        flagged_df = lookup_join(
            flagged_df,
            dimension_keys[column],
            column,
            "left",
            keys_from=key_source_df,
            salt_from=salt_from,
        )
        flagged_df = flagged_df.selectExpr("* EXCEPT (_known)", flag_expr)
    flag_columns_sql = "".join(f", _unknown_{column}" for column in dimension_keys)
    return flagged_df.selectExpr(
        *df.columns, f"concat_ws(','{flag_columns_sql}) AS unknown_keys"
    )
