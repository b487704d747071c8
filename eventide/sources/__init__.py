"""Reading and writing: declared-schema logs, files, message logs, catalogs and keyed sinks."""
