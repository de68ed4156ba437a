"""Command-line interface, with one module per command group and one function per command."""
