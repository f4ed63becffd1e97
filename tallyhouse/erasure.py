"""Erase customer PII from the raw zone, staging tables, labels, warehouse and online snapshots.

The customers' transaction ids are persisted first, because erasure removes the link between a transaction
and its customer. Later steps rewrite only the partitions that still contain data to erase, so the job is
idempotent and safe to interrupt. Cursors and the remaining surrogate keys are unchanged.

Folders superseded by a rewrite still contain the data. An erasure is complete only once the folders
returned by ``CustomerEraser.folders_to_expire`` are deleted.
"""

from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.deployment import Deployment
from tallyhouse.features.catalog import LABEL_FEATURES, TRANSACTION_FEATURES
from tallyhouse.operators.lookup import null_safe_semi_join, null_safe_anti_join
from tallyhouse.operators.merge import append_missing
from tallyhouse.operators.redaction import Redaction
from tallyhouse.operators.stacking import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import ACCOUNTS, CUSTOMERS, FRAUD_LABELS, TRANSACTIONS
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.conformed import DEVICE, LOCATION
from tallyhouse.warehouse.entities import ACCOUNT, CUSTOMER
from tallyhouse.warehouse.fact import FACT, to_reference_rows

# Transaction columns that contain the customer's personal data.
PII_COLUMNS = (
    "card_number_masked",
    "customer_ip_address",
    "customer_location_city",
    "customer_location_state",
    "customer_location_country",
    "transaction_location_lat",
    "transaction_location_lon",
    "device_id",
    "user_agent",
    "session_id",
)
PII_TABLES = (TRANSACTIONS.name, CUSTOMERS.name, ACCOUNTS.name)
PII_MODELS = (CUSTOMER.name, ACCOUNT.name, DEVICE.name, FACT)
PII_VIEWS = (TRANSACTION_FEATURES, LABEL_FEATURES)

REPORT_SCHEMA = "layer string, table_name string, record_id bigint, rows_deleted bigint, values_cleared bigint"


class CustomerEraser:
    """Erases customer data from a deployment's existing stores. No other job may write concurrently."""

    def __init__(self, deployment: Deployment):
        self.spark = deployment.spark
        self._deployment = deployment
        self._raw = deployment.lake.raw
        self._warehouse = deployment.warehouse()
        self._erased = Table(self.spark, f"{deployment.root}/erased_transactions")
        store = deployment.feature_store()
        self._tables = {
            **{("stage", name): deployment.lake.stage(name) for name in PII_TABLES},
            ("labels", FRAUD_LABELS.name): deployment.labels,
            **{("warehouse", name): self._warehouse.table(name) for name in PII_MODELS},
            **{("online", view.name): store.snapshot(view) for view in PII_VIEWS},
        }
        self._unreported = {
            **{
                ("warehouse", dim.name): deployment.histories[dim].tables()
                for dim in (CUSTOMER, ACCOUNT)
            },
            ("warehouse", "unresolved"): (self._warehouse.unresolved,),
            ("warehouse", "measures"): (deployment.measures.table,),
        }

    def erase(self, customers: int | Iterable[int] | DataFrame) -> DataFrame:
        """Erase customers given as an id, an iterable of ids or a DataFrame with a ``customer_id`` column.

        Null and duplicate ids are ignored. Customer profiles are deleted and references to them are
        cleared. If any version of a transaction belongs to one of the customers, its PII columns are
        cleared in all versions, along with its label notes and location and device keys, and its snapshot
        rows are deleted. Devices no longer referenced by any fact row are also deleted.

        Returns the rows deleted and values cleared per record in this call, by ``layer`` and
        ``table_name``. Dimension histories, unresolved references and the ids in the measures table are
        also redacted, but are not included in the report.
        """
        customer_ids = self._distinct_ids(customers)
        redactions = self._redactions(
            customer_ids, self._note_transactions(customer_ids)
        )
        jobs = [
            partial(self._erase_raw, name, redactions["stage", name])
            for name in self._raw_tables()
        ]
        jobs += [
            partial(self._erase_table, *table_key, redactions[table_key])
            for table_key, table in self._tables.items()
            if table.exists()
        ]
        reports = run_concurrently(self.spark, jobs)
        for table_key, tables in self._unreported.items():
            run_concurrently(
                self.spark,
                [partial(table.redact, redactions[table_key]) for table in tables],
            )
        return union_all([create_local_df(self.spark, [], REPORT_SCHEMA), *reports])

    def folders_to_expire(self) -> list[str]:
        """Return the unused folders that may still contain erased data."""
        tables = chain(self._tables.values(), *self._unreported.values())
        return [
            *(
                folder
                for name in PII_TABLES
                for folder in self._raw.unused_folders(name)
            ),
            *(folder for table in tables for folder in table.unused_folders()),
            *self._warehouse.other_builds(),
        ]

    def _distinct_ids(self, customers: int | Iterable[int] | DataFrame) -> DataFrame:
        if not isinstance(customers, DataFrame):
            ids = [customers] if isinstance(customers, int) else customers
            customers = create_local_df(
                self.spark, [(id_,) for id_ in ids], f"{CUSTOMER.key} bigint"
            )
        return checkpoint_df(
            customers.select(F.col(CUSTOMER.key).cast("bigint")).dropna().distinct()
        )

    def _raw_tables(self) -> list[str]:
        return [name for name in PII_TABLES if self._raw.has_table(name)]

    def _note_transactions(self, customer_ids: DataFrame) -> DataFrame:
        """Persist the customers' transaction ids and return all ids recorded so far."""
        tables = (
            self._tables["stage", TRANSACTIONS.name],
            self._tables["warehouse", FACT],
        )
        transaction_dfs = [create_local_df(self.spark, [], TRANSACTIONS.schema)]
        transaction_dfs += [table.read() for table in tables if table.exists()]
        if self._raw.has_table(TRANSACTIONS.name):
            transaction_dfs.append(self._raw.read_all(TRANSACTIONS.name))
        ownership_df = union_all(
            df.select(TRANSACTIONS.key, CUSTOMER.key) for df in transaction_dfs
        )
        transaction_ids = null_safe_semi_join(
            ownership_df, customer_ids, [CUSTOMER.key]
        ).select(TRANSACTIONS.key)
        append_missing(self._erased, transaction_ids, [TRANSACTIONS.key])
        return self._erased.read()

    def _redactions(
        self, customer_ids: DataFrame, transaction_ids: DataFrame
    ) -> dict[tuple[str, str], Redaction]:
        by_transaction = Redaction(TRANSACTIONS.key)
        clear_customer_id = by_transaction.clearing([CUSTOMER.key], customer_ids)
        delete_profiles = Redaction(CUSTOMER.key).deleting(customer_ids)
        clear_account_owner = Redaction(ACCOUNT.key).clearing(
            [CUSTOMER.key], customer_ids
        )
        return {
            ("stage", TRANSACTIONS.name): clear_customer_id.clearing(
                PII_COLUMNS, transaction_ids
            ),
            ("stage", CUSTOMERS.name): delete_profiles,
            ("stage", ACCOUNTS.name): clear_account_owner.dropping_elements(
                "joint_customer_ids", customer_ids
            ),
            ("labels", FRAUD_LABELS.name): by_transaction.clearing(
                ["notes"], transaction_ids
            ),
            ("warehouse", CUSTOMER.name): delete_profiles,
            ("warehouse", ACCOUNT.name): clear_account_owner,
            ("warehouse", DEVICE.name): self._unused_devices(transaction_ids),
            ("warehouse", FACT): clear_customer_id.clearing(
                [LOCATION.key, DEVICE.key], transaction_ids
            ),
            ("warehouse", "unresolved"): by_transaction.deleting(
                to_reference_rows(customer_ids, CUSTOMER.key)
            ),
            ("warehouse", "measures"): clear_customer_id.clearing(
                ["device_id"], transaction_ids
            ),
            **{
                ("online", view.name): by_transaction.deleting(transaction_ids)
                for view in PII_VIEWS
            },
        }

    def _unused_devices(self, transaction_ids: DataFrame) -> Redaction:
        """Build a redaction that deletes devices not referenced by any fact row outside ``transaction_ids``."""
        device_table, fact_table = map(self._warehouse.table, (DEVICE.name, FACT))
        if not device_table.exists():
            return Redaction(DEVICE.key)
        unused_df = device_table.read().select(DEVICE.key)
        if fact_table.exists():
            other_facts_df = null_safe_anti_join(
                fact_table.read(), transaction_ids, [TRANSACTIONS.key]
            )
            unused_df = null_safe_anti_join(
                unused_df, other_facts_df.select(DEVICE.key).distinct(), [DEVICE.key]
            )
        return Redaction(DEVICE.key).deleting(checkpoint_df(unused_df))

    def _erase_raw(self, name: str, redaction: Redaction) -> DataFrame:
        report_df = _build_erasure_report(
            "raw", name, redaction.losses(self._raw.read_all(name))
        )
        self._raw.redact(name, redaction)
        return report_df

    def _erase_table(self, layer: str, name: str, redaction: Redaction) -> DataFrame:
        table = self._tables[layer, name]
        report_df = _build_erasure_report(layer, name, redaction.losses(table.read()))
        table.redact(redaction)
        return report_df


def _build_erasure_report(layer: str, name: str, counts_df: DataFrame) -> DataFrame:
    """Build one table's report, checkpointing the counts because their source files are about to expire."""
    return checkpoint_df(counts_df).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"
    )
