"""Writers: tuple text, compacted files, JDBC tables and cell puts."""
