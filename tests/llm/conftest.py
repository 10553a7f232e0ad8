from hypothesis import settings

# Disable deadlines: import time in the first example or a busy machine would make tests flaky.
settings.register_profile("corpus", deadline=None, database=None)
settings.load_profile("corpus")
