"""Exact document similarity join using the Jaccard distance between word shingle sets.

`join` is the entry point. It converts texts to sets (`shingles`), groups sets that are close enough
for distances to be informative (`neighbourhoods`), partitions those groups around pivots
(`regions`) and compares the remaining candidates in blocks of bounded size (`tiles`).
"""
