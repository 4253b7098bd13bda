"""End-to-end jobs.  Each reads the input tables under a root folder and
returns its result as a DataFrame; jobs that persist results take an
optional :class:`spanscore.sources.tables.Workspace`."""
