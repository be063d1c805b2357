"""factline: composable PySpark operators that turn raw, related exports into
clean fact tables, with a delivered-order revenue job as the worked example."""

__version__ = "0.1.0"
