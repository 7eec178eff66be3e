"""The customer schema: columns, their CSV headers and their roles in the model."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from ebbwatch.errors import InputError


class CustomerColumn(NamedTuple):
    name: str
    header: str
    dtype: str


# Column name, CSV header and data type. total_charges is a string because it is blank until the first bill.
CUSTOMER_COLUMNS = (
    CustomerColumn("customer_id", "customerID", "string"),
    CustomerColumn("area", "Area", "string"),
    CustomerColumn("senior", "Senior", "int"),
    CustomerColumn("household", "Household", "string"),
    CustomerColumn("phone_lines", "PhoneLines", "int"),
    CustomerColumn("support_plan", "SupportPlan", "string"),
    CustomerColumn("handset", "Handset", "string"),
    CustomerColumn("tenure", "tenure", "int"),
    CustomerColumn("internet_service", "InternetService", "string"),
    CustomerColumn("contract", "Contract", "string"),
    CustomerColumn("payment_method", "PaymentMethod", "string"),
    CustomerColumn("monthly_charges", "MonthlyCharges", "double"),
    CustomerColumn("total_charges", "TotalCharges", "string"),
    CustomerColumn("churn", "Churn", "string"),
)
COLUMN_NAMES = tuple(column.name for column in CUSTOMER_COLUMNS)
CUSTOMER_SCHEMA = ", ".join(
    f"{column.name} {column.dtype}" for column in CUSTOMER_COLUMNS
)

# Columns that identify a row's source. They are passed through and never used as features.
LINEAGE_COLUMNS = (
    "row_id",
    "record_id",
    "file_id",
    "line_no",
    "changed_at",
    "published_at",
)

# Columns added by encoding and scoring, which would silently overwrite an attribute of the same name.
DERIVED_COLUMNS = "line split positive features n_unseen reason intercept coefficients margin probability prediction".split()


@dataclass(frozen=True)
class FeatureSpec:
    """The identifier, label and feature columns of a table. The defaults match the customer schema above."""

    identifier: str = "customer_id"
    label: str = "churn"
    one_hot: tuple[str, ...] = ("payment_method", "contract", "internet_service")
    indexed: tuple[str, ...] = (
        "area",
        "senior",
        "household",
        "phone_lines",
        "support_plan",
        "handset",
    )
    numeric: tuple[str, ...] = ("tenure", "monthly_charges", "total_charges")
    stayed: str = "No"
    left: str = "Yes"

    @property
    def categoricals(self) -> tuple[str, ...]:
        return self.one_hot + self.indexed

    @property
    def attributes(self) -> tuple[str, ...]:
        """The model's input columns, in feature vector order."""
        return self.categoricals + self.numeric

    def role_of(self, name: str) -> str:
        """Return the column's role. Columns with no other role are index-encoded, regardless of type."""
        if name == self.identifier:
            return "identifier"
        if name == self.label:
            return "label"
        if name in self.numeric:
            return "numeric"
        return "one_hot" if name in self.one_hot else "indexed"

    def for_columns(self, columns: Iterable[str]) -> FeatureSpec:
        """Return a spec with indexed features inferred from ``columns``, in table order for a deterministic layout."""
        indexed_columns = [
            name
            for name in columns
            if self.role_of(name) == "indexed" and name not in LINEAGE_COLUMNS
        ]
        return replace(self, indexed=tuple(indexed_columns))

    @property
    def export_columns(self) -> tuple[CustomerColumn, ...]:
        """The columns to read from a CSV. With a non-default schema all columns are read as strings, so that how a
        value is interpreted does not depend on the other values in its file."""
        names = (self.identifier, *self.attributes, self.label)
        if set(names) == set(COLUMN_NAMES):
            return CUSTOMER_COLUMNS
        headers = {column.name: column.header for column in CUSTOMER_COLUMNS}
        return tuple(
            CustomerColumn(name, headers.get(name, name), "string") for name in names
        )

    def require(self, columns: Iterable[str]) -> None:
        """Raise ``InputError`` if a required column is missing or an attribute has a reserved name."""
        present = set(columns)
        missing = [
            name
            for name in (self.identifier, *self.attributes, self.label)
            if name not in present
        ]
        if missing:
            raise InputError(
                f"the customer table lacks required columns: {', '.join(missing)}"
            )
        if reserved := [
            name for name in self.attributes if name.lower() in DERIVED_COLUMNS
        ]:
            raise InputError(
                f"these attributes have reserved names and must be renamed: {', '.join(reserved)}"
            )


CUSTOMER_SPEC = FeatureSpec()
