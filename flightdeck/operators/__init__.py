"""DataFrame -> DataFrame building blocks.  Each function takes the frames it
reads and its parameters, and returns a lazy DataFrame."""
