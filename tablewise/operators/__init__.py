"""Operators: projections and filters (``relational``), aggregates, ordering and top-k
(``ordering``), SQL over named tables and streams (``sql``), and model steps (``learning``)."""
