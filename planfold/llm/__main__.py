from planfold.catalog import get_module_jobs
from planfold.cli import main
from planfold.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
