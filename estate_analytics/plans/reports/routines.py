"""The four business functions, exposed as SQL UDFs.

Unlike with Python UDFs, Spark inlines the function body and rewrites its subquery as a join, so applying
one to a column costs a single join instead of one lookup per row.
"""

from datetime import date

from pyspark.sql import DataFrame

from estate_analytics.functions.parsing import PHONE_PATTERN
from estate_analytics.model import PRICE_TYPE, TOTAL_TYPE
from estate_analytics.sources.database import Database

_FUNCTION_TEMPLATES = (
    """service_is_active(wanted STRING) RETURNS INT
    COMMENT '1 if the contract behind the service ends after {as_of}, else 0'
    RETURN if((
        SELECT max(contract_end)
        FROM (
            SELECT lower(rtrim(s.service_id)) AS service_key, c.contract_end
            FROM {service} s JOIN {contractor} c ON lower(rtrim(s.contractor_id)) = lower(rtrim(c.contractor_id))
        )
        WHERE service_key = lower(rtrim(wanted))
    ) > DATE '{as_of}', 1, 0)""",
    """service_cost(wanted STRING) RETURNS {price}
    COMMENT 'The current price of the service, null if it is unknown'
    RETURN (
        SELECT max(cost)
        FROM (SELECT lower(rtrim(service_id)) AS service_key, cost FROM {service})
        WHERE service_key = lower(rtrim(wanted))
    )""",
    """apartment_cost(wanted STRING) RETURNS {total}
    COMMENT 'The current prices of all bills of the apartment added up, 0 if it has none'
    RETURN coalesce((
        SELECT sum(cost)
        FROM (
            SELECT lower(rtrim(b.apartment_no)) AS apartment_key, s.cost
            FROM {monthly_bill} b JOIN {service} s ON lower(rtrim(b.service_id)) = lower(rtrim(s.service_id))
        )
        WHERE apartment_key = lower(rtrim(wanted))
    ), 0)""",
    r"""phone_is_valid(phone STRING) RETURNS INT
    COMMENT '1 for exactly ddd-ddd-dddd with a first digit other than 0, else 0'
    RETURN if(phone RLIKE r'\A{phone}\z', 1, 0)""",
)


def create_functions(database: Database, as_of: date) -> None:
    """Create persistent functions in the database. Each call reads the current contents of its tables."""
    table_names = {
        name: database.qualified(name)
        for name in ("monthly_bill", "service", "contractor")
    }
    for definition in _render_definitions(table_names, as_of):
        database.spark.sql(f"CREATE OR REPLACE FUNCTION {database.name}.{definition}")


def register_functions(
    bill: DataFrame, service: DataFrame, contractor: DataFrame, as_of: date
) -> None:
    """Register session-scoped temporary functions backed by the given DataFrames."""
    dataframes = {"monthly_bill": bill, "service": service, "contractor": contractor}
    view_names = {name: f"estate_function_{name}" for name in dataframes}
    for name, df in dataframes.items():
        df.createOrReplaceTempView(view_names[name])
    for definition in _render_definitions(view_names, as_of):
        bill.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _render_definitions(table_names: dict[str, str], as_of: date) -> list[str]:
    params = {
        "as_of": as_of.isoformat(),
        "price": PRICE_TYPE,
        "total": TOTAL_TYPE,
        "phone": PHONE_PATTERN,
        **table_names,
    }
    return [template.format(**params) for template in _FUNCTION_TEMPLATES]
