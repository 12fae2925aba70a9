"""Reports built on the mart, staging tables and logs.

Reports exclude facts with no match in a required dimension, so totals can differ between reports;
`operations.mart_integrity_report` quantifies the difference. Facts are pre-aggregated by customer
or product key before joining those dimensions, which avoids join skew from hot keys.
"""
