"""DataFrame-to-DataFrame transforms.  They work on batch and streaming frames alike
unless their docstring says otherwise."""
