"""Partner billing and revenue analytics on Spark.

Partners report guest bookings at retreats, confirm them on monthly
verification forms and are charged commission on completed bookings. This
package computes that work as DataFrame jobs over all partners at once:
listings, dashboards, commission pricing, consolidated invoicing, payment
reconciliation, alerts, monthly reports, request-log changes and streams.

Every operator is a function from DataFrames (and explicit parameters such as
``as_of``) to a DataFrame; none reads the wall clock or collects data rows.
"""

from partner_ledger.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
