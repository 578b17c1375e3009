"""Column functions: JVM-side expressions that pull structure out of page text.

Every function here takes and returns ``Column`` objects, so callers compose them inside one
projection and Catalyst keeps the work in a single narrow stage.
"""
