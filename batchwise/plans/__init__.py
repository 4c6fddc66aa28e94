"""Jobs: each takes the folder holding the input tables (and, where it
stores results, an output folder) and returns the result as a DataFrame.

``cohort_jobs`` holds the daily jobs with stored state; the other modules
hold one runner per query of their workload.
"""
