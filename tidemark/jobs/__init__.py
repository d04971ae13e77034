"""End-to-end jobs: read typed files, run the operators, publish tables and reports.

Each job takes explicit input paths and an output folder, writes its results
there and returns the published result read back from storage (so callers
never recompute the job's lineage).
"""
