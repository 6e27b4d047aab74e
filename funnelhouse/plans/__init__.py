"""Jobs that read and write warehouse tables, and the named queries built on them."""
