"""Column expressions shared by the batch and streaming jobs. All run in the JVM, without Python UDFs."""
