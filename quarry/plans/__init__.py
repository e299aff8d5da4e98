"""Report transforms by domain: rides, app usage, credit risk, sales, schools and the loan book.

Each function is a lazy DataFrame transform; the runnable jobs that read the
tables and write results are in ``quarry.jobs``.
"""
