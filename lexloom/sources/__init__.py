"""Table readers and writers for various file formats, upload folders, sharded directories and databases."""
