"""Writers: CSV backups, warehouse tables and HTML page exports."""
