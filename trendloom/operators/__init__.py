"""DataFrame-to-DataFrame transformations.

Operators are independent of sources and sinks. Where an operator takes ``by``, it is a list of
grouping columns, such as ``["batch_id"]`` or ``["channel"]``.
"""
