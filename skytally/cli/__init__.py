"""Command-line interface with one subcommand per job."""
