"""Reusable DataFrame operators: counting, ranking, latest-row selection, skew-aware joins,
sketches and iterative graph / clustering / model fits."""
