"""Reading raw tables and text files, and publishing results."""
