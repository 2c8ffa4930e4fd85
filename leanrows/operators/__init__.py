"""DataFrame operators that work on any table and compose with ``DataFrame.transform``."""
