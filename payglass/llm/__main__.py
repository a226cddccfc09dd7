from payglass.cli import main
from payglass.llm import jobs

main(modules=[jobs])
