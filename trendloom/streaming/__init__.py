"""Structured Streaming jobs whose results are independent of micro-batch boundaries and restarts.

State that Spark can pre-aggregate lives in its state store. State that depends on the order within
a key lives in small versioned tables instead, because a stateful operator would send all rows of
a hot key to one task; those jobs order each micro-batch with the range-partitioned batch operators.
"""
