"""Row-by-row reference implementations of jobs that cannot be expressed in SQL, using only the standard library."""
