from payglass.cli import main

main()
