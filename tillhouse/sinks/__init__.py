"""Writers for warehouse tables, streaming tables and relational databases."""
