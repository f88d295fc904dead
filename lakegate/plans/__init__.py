"""End-to-end jobs. Each reads the named tables under a tables folder, chains operators and
returns a DataFrame; jobs that write take or create their output folders."""
