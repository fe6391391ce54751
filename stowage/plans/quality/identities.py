"""Identity resolution: link customer records within a group that refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, regexp_replace, row_number

from stowage.functions import text
from stowage.operators.components import connected_components
from stowage.operators.joins import lookup_join
from stowage.operators.merge import last_per_key
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import AGENCY_COL, CURSOR_COL, CUSTOMER_KEY, LOAD_ORDER
from stowage.sources.scratch import materialize


def link_customer_identities(
    extract: DataFrame, catalog: Catalog, max_customers_per_contact: int = 20
) -> DataFrame:
    """Assign one identity to all customers linked, directly or transitively, by a shared contact.

    Contacts are each customer's latest email and phone. A contact shared by more than
    `max_customers_per_contact` customers in a group is ignored as a placeholder, such as a
    dealership's own number. The identity's ID, `identity_seq`, is the lowest cursor position among
    its members' latest rows.
    """
    versions = extract.dropna(subset=list(CUSTOMER_KEY)).select(
        AGENCY_COL,
        text.strip_nul("ndclientdms").alias("ndclientdms"),
        *LOAD_ORDER,
        "email",
        "phone",
    )
    agency_groups = lookup_join(
        catalog.agencies, catalog.companies, ["company_id"]
    ).select(col("agency_id").alias(AGENCY_COL), "group_id")
    customers = materialize(
        lookup_join(
            last_per_key(versions, CUSTOMER_KEY, LOAD_ORDER),
            agency_groups,
            [AGENCY_COL],
        ).select(
            *CUSTOMER_KEY,
            "group_id",
            col(CURSOR_COL).alias("node"),
            lower(text.strip("email")).alias("email"),
            regexp_replace("phone", "[^0-9]+", "").alias("phone"),
        )
    )
    components = connected_components(
        _build_contact_edges(customers, max_customers_per_contact), near=["group_id"]
    )
    identities = components.groupBy("component").agg(
        F.min("node").alias("first_node"), count("*").alias("size")
    )
    return customers.join(
        lookup_join(components, identities, ["component"]), "node", "left"
    ).selectExpr(
        *CUSTOMER_KEY,
        "group_id",
        "nvl(first_node, node) AS identity_seq",
        "nvl(size, 1) AS identity_size",
    )


def _build_contact_edges(
    customers: DataFrame, max_customers_per_contact: int
) -> DataFrame:
    """Build an edge from each customer to the first customer with the same contact.

    This star topology gives the same components as all pairs with a linear number of edges.

    One row over the limit is enough to detect a placeholder. Spark applies that rank filter
    before the shuffle, so placeholder contacts do not skew a single task.
    """
    contact_window = Window.partitionBy("contact", "kind", "group_id")
    return (
        customers.unpivot(["group_id", "node"], ["email", "phone"], "kind", "contact")
        .filter("contact != ''")
        .withColumn("rank", row_number().over(contact_window.orderBy("node")))
        .filter(col("rank") <= max_customers_per_contact + 1)
        .withColumns(
            {
                "holders": F.max("rank").over(contact_window),
                "first": F.min("node").over(contact_window),
            }
        )
        .filter((col("holders") <= max_customers_per_contact) & (col("rank") > 1))
        .selectExpr("group_id", "node AS a", "first AS b")
    )
