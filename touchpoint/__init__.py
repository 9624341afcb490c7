"""Marketing attribution on Spark.

Credits each visitor's lead to a visit (last paid click and other models),
builds daily campaign funnels with their ad spend, and reports conversion,
unit costs, return on investment and the visit-to-lead lag, as composable
DataFrame functions made of Spark built-ins.
"""

__version__ = "0.1.0"
