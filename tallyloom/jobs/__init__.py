"""Batch jobs that read from and write to paths.

Each job returns its main result and is a subcommand of ``python -m tallyloom``. Short summaries are logged; output
that scales with the input is written to the output folder.
"""
