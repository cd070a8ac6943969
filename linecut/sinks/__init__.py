"""Writers: fixed-width text, CSV that reads back exactly, JDBC append and batched bulk loads."""
