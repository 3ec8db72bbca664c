"""Reading and writing feeds, master snapshots, documents and warehouse tables."""
