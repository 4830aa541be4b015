"""Jobs that write tables to fixed subdirectories of a given output directory."""
