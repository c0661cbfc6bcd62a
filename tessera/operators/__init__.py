"""DataFrame-to-DataFrame steps: counting, joins, checks, routing and download bookkeeping."""
