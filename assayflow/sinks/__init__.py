"""Writers: catalog tables (create, overwrite, publish only when changed) and exports."""
