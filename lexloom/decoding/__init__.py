"""Token-by-token text generation, using joins for models of any size or Arrow batches for small models.

Both decoders use the configuration in ``settings`` and produce identical text.
"""
