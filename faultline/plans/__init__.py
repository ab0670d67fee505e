"""Jobs that read a folder of tables and compose operators end to end."""
