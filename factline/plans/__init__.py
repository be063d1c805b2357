"""Compositions of operators: the fact build, the batch job and its variants."""
