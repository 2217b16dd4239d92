"""DataFrame transformations that can be used without recipes or a fact store."""
